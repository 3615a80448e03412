"""Packing documents into training sequences along a space-filling curve.

Every document becomes a hashed vector of its tokens, projected to a few
dimensions and placed on a Hilbert curve, where neighbours have similar words.
The documents, in curve order, form one stream of tokens that is cut every
``SEQUENCE_TOKENS``; only the end of the stream needs shorter sequences, whose
lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from pitlane.llm.tables import read_table, saved

SEQUENCE_TOKENS = 4096
SEPARATOR_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"

FEATURES = 1024
DIMENSIONS = 4
BITS = 15
# Encoded words kept by a worker before it starts afresh.
KNOWN_WORDS = 1 << 20
# Texts with other characters, or with what may be a special token, aren't plain.
NOT_PLAIN = re.compile(r"[^\t-\r -~À-ÖØ-öø-ÿ¡¿«»–—‘’“”…]|<\|")
PLAIN_WORD = re.compile(r"[a-zß-öø-ÿ]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit numbers, as the ``tokenizers`` library gives them.

    Reads a word-wise BPE vocabulary whose words end in ``</w>``. Texts of plain
    Latin letters, digits and punctuation go through ``tiktoken``, which is
    several times faster: words are put on lines of their own, and the line end
    takes the place of ``</w>``. Others go through ``tokenizers``.
    """

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        octet = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}

        def spelled(token: str) -> bytes:
            word = token.removesuffix("</w>")
            return bytes(octet[c] for c in word) + b"\n" * (word != token)

        ids = {spelled(t): i for t, i in model["vocab"].items() if all(c in octet for c in t)}
        # Joining a word's last byte to its end comes before all merges.
        order = [bytes([b]) for b in range(256)] + [bytes([b, 10]) for b in range(256)]
        order += [spelled("".join(pair)) for pair in model["merges"]]
        ranks = {token: rank for rank, token in enumerate(dict.fromkeys(order))}
        self.words = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self.ids = np.array([ids.get(token, 0) for token in ranks], "<u4")
        self.last = np.array([token.endswith(b"\n") for token in ranks])
        self.known: dict[str, bytes] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def _learn(self, words: list[str]) -> None:
        tokens = self.words.encode_to_numpy("\n".join([*words, ""]), disallowed_special=())
        ids = self.ids[tokens].tobytes()
        ends = (4 * np.flatnonzero(self.last[tokens]) + 4).tolist()
        self.known.update(
            (word, ids[start:end]) for word, start, end in zip(words, [0, *ends], ends)
        )

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if NOT_PLAIN.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = PLAIN_WORD.findall(text.lower())
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > KNOWN_WORDS:
                self.known, new = {}, set(words)
            self._learn(list(new))
        return b"".join(map(self.known.__getitem__, words))


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``points`` (integers below 2^bits).

    Works down from the highest bit: the cell's place in its parent follows the
    Gray code, and the axes of what is inside are flipped or swapped to suit.
    """
    axes = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        inside = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & inside)
            axes[0] ^= np.where(upper, inside, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= flip
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis >> level) & 1
    return key


def curve_positions(documents: list[bytes]) -> np.ndarray:
    """Hilbert keys of documents, given as token ids."""
    vectors = np.zeros((len(documents), FEATURES), np.float32)
    for row, ids in zip(vectors, documents):
        row += np.bincount(np.frombuffer(ids, "<u4") % FEATURES, minlength=FEATURES)
    vectors = np.log1p(vectors)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9
    axes = np.random.default_rng(0).standard_normal((FEATURES, DIMENSIONS)).astype(np.float32)
    # Unit vectors give standard normal coordinates; the logistic curve spreads them evenly.
    cells = (1 << BITS) / (1 + np.exp(-1.7 * (vectors @ axes)))
    return hilbert_key(np.minimum(cells, (1 << BITS) - 1).astype(np.int64))


def _tokenize(path: str, separator: int):
    end = np.array([separator], "<u4").tobytes()
    tokenizer = WordTokenizer(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                ids = [tokenizer.encode(text) + end for text in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    batch.column("row"),
                    batch.column("id"),
                    pa.array(ids, pa.binary()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(curve_positions(ids)),
                ], ["row", "id", "token_ids", "tokens", "curve"])

    return run


def _running_total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        tokens = batch.column("tokens").to_numpy()
        ends = total + np.cumsum(tokens)
        if len(ends):
            total = int(ends[-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("part"), batch.column("tokens"), pa.array(ends - tokens)],
            ["row", "part", "tokens", "before"],
        )


def stream_positions(documents: DataFrame) -> DataFrame:
    """(row, position): tokens before each document when all are put in curve order."""
    placed = (
        documents.select("curve", "row", "tokens")
        .repartitionByRange("curve", "row")
        .sortWithinPartitions("curve", "row")
        .select("row", F.spark_partition_id().alias("part"), "tokens")
        .mapInArrow(_running_total, "row long, part int, tokens long, before long")
    )
    placed = saved(placed, "stream-positions")
    # One row for each partition.
    parts = placed.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))
    return placed.join(F.broadcast(starts), "part").select(
        "row", (F.col("start") + F.col("before")).alias("position")
    )


def sequence_starts_after(total: int, size: int) -> list[int]:
    """Where sequences start after the last full one; each is a power of two long."""
    at = total - total % size
    starts = []
    while at < total:
        starts.append(at)
        at += 1 << (total - at).bit_length() - 1
    return starts


def _cut(total: int, size: int):
    full = total // size
    tail = sequence_starts_after(total, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, rows = [], []
            documents = zip(batch.column("token_ids"), batch.column("position").to_pylist())
            for owner, (ids, position) in enumerate(documents):
                ids = ids.as_buffer()
                end = position + ids.size // 4
                first = position - position % size
                starts = [*range(first, min(end, full * size), size), *tail]
                bounds = [s for s in starts if position < s < end]
                for start, stop in zip([position, *bounds], [*bounds, end]):
                    if start < full * size:
                        sequence, begin = start // size, start - start % size
                    else:
                        nth = sum(s <= start for s in tail) - 1
                        sequence, begin = full + nth, tail[nth]
                    owners.append(owner)
                    rows.append((start - position, stop - start, sequence, start - begin,
                                 ids[4 * (start - position):4 * (stop - position)]))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(owners, pa.int64())),
                batch.column("tokens").take(pa.array(owners, pa.int64())),
                *(pa.array(column, pa.int64()) for column in columns[:4]),
                pa.array([x.to_pybytes() for x in columns[4]], pa.binary()),
            ], ["id", "doc_tokens", "start", "length", "sequence_id", "offset", "token_ids"])

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """The pieces of all documents: (id, doc_tokens, start, length, sequence_id, offset, token_ids).

    A document's tokens are followed by ``separator_id``; a null or empty text
    has just that one. ``start`` counts its tokens before the piece, ``offset``
    those before it in the sequence. ``token_ids`` holds little-endian 32-bit
    numbers. Repeated rows are packed each time. A text longer than a sequence is cut. Workers read ``tokenizer_path``
    too, for texts in other scripts.
    """
    kind = docs.schema[id_col].dataType
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
    )
    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("id", kind)])
    schema = schema.add("token_ids", "binary").add("tokens", "long").add("curve", "long")
    documents = saved(rows.mapInArrow(_tokenize(tokenizer_path, separator_id), schema), "tokens")
    total = documents.agg(F.sum("tokens")).first()[0] or 0
    pieces = T.StructType([T.StructField("id", kind)])
    for name in ("doc_tokens", "start", "length", "sequence_id", "offset"):
        pieces = pieces.add(name, "long")
    return (
        documents.drop("curve")
        # The positions grow with the documents, so they are never worth a broadcast.
        .join(stream_positions(documents).hint("merge"), "row")
        .mapInArrow(_cut(total, sequence_tokens), pieces.add("token_ids", "binary"))
    )


def packing_job(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """All documents in sequences of 4096 tokens, one row for each piece.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    docs = read_table(spark, source_dir, "documents")
    return pack_to_table(docs, tokenizer_dir)


def pack_to_table(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``pack_documents`` with a checksum in place of the token ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(docs, path).select(
        F.col("id").alias("doc_id"), "start", "length",
        F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )
