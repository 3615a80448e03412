"""Ranked search for the documents that share the rarest words with a query.

Documents of equal length score alike for equal word counts, so the index puts
them into strata. A stratum is read in blocks, whose postings are sorted by term
and count: what a count is worth is worked out once, and the last posting of
each term bounds what the block can give a query. Each query visits blocks from
the highest bound down and stops once the rest can't reach its best documents.

Tasks hold some strata each and return the best documents that they have for
each query; the best of these are the answer. All arithmetic is on whole numbers, so a
score doesn't depend on how documents were spread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.decontamination import split_words
from pitlane.llm.tables import dealt_by_size, read_block, read_table, saved, saved_blocks

TOP = 10
# Query text that a task holds at a time; more queries are searched block by block.
QUERY_BYTES = 4 << 20
# Documents of one stratum whose bounds are taken together.
BLOCK_DOCUMENTS = 2048
# Postings that a task holds at a time.
HELD_POSTINGS = 1 << 21


class Queries:
    """The queries of one block, with numbers for their terms."""

    def __init__(self, folder: str):
        table = read_block(folder)
        self.items = table.column("item").to_pylist()
        words = [set(split_words(text)) for text in table.column("text").to_pylist()]
        #: Each term's number, the same in every task that reads the block.
        self.numbers = {term: i for i, term in enumerate(sorted(set().union(*words)))}
        terms = [np.array(sorted(map(self.numbers.get, own)), np.int64) for own in words]
        self.terms = terms
        self.owner = np.repeat(np.arange(len(terms)), [len(own) for own in terms])
        self.flat = np.concatenate([np.zeros(0, np.int64), *terms])


def _count(folders: dict[int, str]):
    """For each text and block of queries: its length in terms and the counts of known ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None
        for batch in batches:
            texts = [split_words(text.as_py()) for text in batch.column("text")]
            for number, folder in folders.items():
                if known is None or len(folders) > 1:
                    known = Queries(folder).numbers
                terms, counts = [], []
                for words in texts:
                    found = np.fromiter(map(known.get, words, repeat(-1)), np.int32, len(words))
                    own, times = np.unique(found[found >= 0], return_counts=True)
                    terms.append(own)
                    counts.append(times.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number] * len(texts), pa.int32()),
                        batch.column("doc"),
                        pa.array([len(words) for words in texts], pa.int64()),
                        pa.array(terms, pa.list_(pa.int32())),
                        pa.array(counts, pa.list_(pa.int32())),
                    ],
                    ["queries", "doc", "length", "terms", "counts"],
                )

    return run


class Block:
    """Postings of documents that share the normaliser ``norm``, by term and then count."""

    def __init__(self, norm: int, docs: list, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        order = np.lexsort((counts, terms))
        self.docs = docs
        self.places = np.repeat(np.arange(len(docs)), sizes)[order]
        found, at = np.unique(counts[order], return_inverse=True)
        found = found.astype(np.int64)
        self.worth = (1_000_000_000 * found // (1000 * found + 8 * norm))[at]
        self.terms, self.firsts = np.unique(terms[order], return_index=True)
        self.ends = np.append(self.firsts[1:], len(order))

    def bounds(self, queries: Queries, weights: np.ndarray) -> np.ndarray:
        """The most that a document of the block could score for each query."""
        most = np.zeros(len(weights), np.int64)
        most[self.terms] = self.worth[self.ends - 1]
        # Sums of whole numbers below 2^53 are exact in doubles.
        parts = (weights * most)[queries.flat]
        return np.bincount(queries.owner, parts, len(queries.terms)).astype(np.int64)

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.terms, terms)
        here = at < len(self.terms)
        here[here] = self.terms[at[here]] == terms[here]
        total = np.zeros(len(self.docs), np.int64)
        for k, weight in zip(at[here], weights[terms[here]]):
            # A term has one posting for each document, so no place comes twice.
            postings = slice(self.firsts[k], self.ends[k])
            total[self.places[postings]] += weight * self.worth[postings]
        return total


def _rank(found: tuple) -> tuple:
    score, doc = found
    return -score, doc is None, doc


class Best:
    """The best documents so far of each query of a block."""

    def __init__(self, folder: str, frequencies: str, documents: int, top: int):
        self.queries = Queries(folder)
        self.weights = np.zeros(len(self.queries.numbers), np.int64)
        table = read_block(frequencies)
        for term, holders in zip(table.column("term").to_pylist(), table.column("documents").to_pylist()):
            self.weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
        self.top = top
        self.found: list[list[tuple]] = [[] for _ in self.queries.items]

    def visit(self, blocks: list[Block]) -> None:
        if not blocks:
            return
        bounds = np.array([block.bounds(self.queries, self.weights) for block in blocks])
        for query, terms in enumerate(self.queries.terms):
            best = self.found[query]
            for at in np.argsort(-bounds[:, query], kind="stable"):
                least = best[-1][0] if len(best) == self.top else 1
                if bounds[at, query] < least:
                    break
                scores = blocks[at].scores(terms, self.weights)
                docs = blocks[at].docs
                better = np.flatnonzero(scores >= least)
                if len(better) > self.top:
                    # Only ties with the last of the block's best need their ids compared.
                    cut = np.partition(scores[better], -self.top)[-self.top]
                    better = better[scores[better] >= cut]
                best += [(int(scores[i]), docs[i]) for i in better]
                best.sort(key=_rank)
                del best[self.top:]

    def rows(self, doc_type: pa.DataType) -> pa.RecordBatch:
        rows = [(item, doc, score) for item, best in zip(self.queries.items, self.found) for score, doc in best]
        item, doc, score = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int64()), pa.array(doc, doc_type), pa.array(score, pa.int64())],
            ["item", "doc", "score"],
        )


def _search(folders: dict[int, str], frequencies: dict[int, str], documents: int, top: int):
    """The best documents of a task for each query, from rows sorted by query block and stratum."""

    def blocks_of(table: pa.Table) -> Iterator[Block]:
        norms = table.column("norm").to_numpy()
        edges = np.flatnonzero(np.diff(norms, prepend=-1)).tolist()
        for start, end in zip(edges, [*edges[1:], len(norms)]):
            for first in range(start, end, BLOCK_DOCUMENTS):
                part = table.slice(first, min(BLOCK_DOCUMENTS, end - first)).combine_chunks()
                lists = part.column("terms").combine_chunks()
                yield Block(
                    int(norms[start]),
                    part.column("doc").to_pylist(),
                    lists.value_lengths().to_numpy(zero_copy_only=False),
                    lists.flatten().to_numpy(),
                    part.column("counts").combine_chunks().flatten().to_numpy(),
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, current, held, postings = None, None, [], 0

        def visit_held() -> None:
            if held:
                best.visit(list(blocks_of(pa.Table.from_batches(held))))
                held.clear()

        for batch in batches:
            numbers = batch.column("queries").to_numpy()
            edges = np.flatnonzero(np.diff(numbers, prepend=-1)).tolist()
            for start, end in zip(edges, [*edges[1:], len(numbers)]):
                if numbers[start] != current:
                    if best:
                        visit_held()
                        yield best.rows(batch.schema.field("doc").type)
                    current, postings = int(numbers[start]), 0
                    best = Best(folders[current], frequencies[current], documents, top)
                held.append(part := batch.slice(start, end - start))
                postings += len(part.column("terms").flatten())
                if postings > HELD_POSTINGS:
                    visit_held()
                    postings = 0
        if best:
            visit_held()
            yield best.rows(batch.schema.field("doc").type)

    return run


def search(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    top: int = TOP,
) -> DataFrame:
    """(``item_col``, rank, ``id_col``, score): the ``top`` documents for each row of ``queries``.

    Terms are runs of digits, letters and characters beyond ASCII, A-Z in lower
    case. A term that few documents hold weighs more; further occurrences in a
    document add less and less, and less in long documents. Equal scores are ranked by id.
    Documents that share no term with a query, or only terms that practically all documents
    hold, are left out. Null and empty texts have no terms. Rows that repeat an id
    are documents, or queries, of their own. Texts are read whole, however long.
    """
    spark = docs.sparkSession
    items = saved(
        queries.select(
            F.monotonically_increasing_id().alias("item"),
            F.col(item_col).alias("name"),
            F.col(item_text_col).alias("text"),
        ),
        "search-queries",
    )
    blocks = dealt_by_size(items.select("item", "text"), "text", QUERY_BYTES)
    folders = saved_blocks(blocks, "query-blocks", "block")
    ids = docs.schema[id_col].dataType.simpleString()
    counted = saved(
        docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).mapInArrow(
            _count(folders), f"queries int, doc {ids}, length long, terms array<int>, counts array<int>"
        ),
        "term-counts",
    )
    one_each = F.col("queries") == F.lit(min(folders, default=0))
    documents, length = counted.where(one_each & (F.col("length") > 0)).agg(F.count("*"), F.sum("length")).first()
    holders = counted.select("queries", F.explode("terms").alias("term")).groupBy("queries", "term").agg(
        F.count("*").alias("documents")
    )
    frequencies = saved_blocks(holders, "term-frequencies", "queries")
    norm = F.expr(f"10 + (90 * length * {documents}L) div {length or 1}L")
    strata = (
        counted.where(F.size("terms") > 0)
        .select("queries", norm.alias("norm"), "doc", "terms", "counts")
        # The document splits strata that hold many.
        .repartitionByRange("queries", "norm", F.xxhash64("doc"))
        .sortWithinPartitions("queries", "norm")
    )
    found = strata.mapInArrow(
        _search(folders, frequencies, documents, top), f"item long, doc {ids}, score long"
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(items.select("item", "name"), "item").select(
        F.col("name").alias(item_col), "rank", F.col("doc").alias(id_col), "score"
    )


def lexical_search_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item by weighted common words."""
    return search(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
