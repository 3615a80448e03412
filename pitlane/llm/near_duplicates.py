"""SimHash near-duplicates found with covering locality-sensitive hashing.

A text's fingerprint has a bit set where over half the hashes of its word
shingles have it. Two texts link if their fingerprints differ in at most
``radius`` bits. Each bit position gets a non-zero vector of ``radius + 1``
bits; table v keeps the positions whose vector has odd overlap with v. Any
``radius`` vectors leave some v that overlaps all of them evenly, so every pair
within the radius has the same key in at least one of the 2^(radius+1) - 1
tables: no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import read_table, saved
from pitlane.operators.graph import connected_components

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
# Members of one key that a task compares at a time; larger groups are dealt
# out over pairs of slices.
SLICE = 2048
_CHUNK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the shingles of white-space separated words, A-Z in lower case.

    A text of fewer words is one shingle; one without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    count = len(words) - width + 1
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count
    )
    ones = np.zeros(64, np.int64)
    for start in range(0, count, _CHUNK):
        octets = hashes[start:start + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > count, bitorder="little")
    return int.from_bytes(bits.tobytes(), "little")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array(
                [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")], np.uint64
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("version"), pa.array(prints.view(np.int64))],
                ["id", "version", "fingerprint"],
            )

    return run


def covering_masks(radius: int) -> list[int]:
    """For each table the fingerprint bits that its key keeps, as signed 64-bit numbers."""
    size = 1 << (radius + 1)
    masks = []
    for v in range(1, size):
        kept = [i for i in range(64) if (v & (1 + i % (size - 1))).bit_count() % 2]
        mask = sum(1 << i for i in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` bits that join the same fingerprints as all such links do."""
    links = []
    rest = np.unique(prints)
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            node = queue.pop()
            # Of signed numbers, bitwise_count would count the bits of the absolute value.
            near = np.bitwise_count((rest ^ node).view(np.uint64)) <= radius
            if near.any():
                reached = rest[near]
                links.extend((int(node), int(other)) for other in reached)
                queue.extend(reached)
                rest = rest[~near]
    return links


def _links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for members in batch.column(0):
                links += spanning_links(members.values.to_numpy(), radius)
            pairs = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"]
            )

    return run


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (src, dst) that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Enough links are returned to join what belongs together, not every pair. A
    key shared by more than ``SLICE`` fingerprints is dealt out over all pairs
    of its slices, so that no task holds such a group whole.
    """
    tables = F.explode(
        F.array(*(
            F.struct(F.lit(n).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
            for n, mask in enumerate(covering_masks(radius))
        ))
    )
    keyed = prints.select("fingerprint").distinct().select("fingerprint", tables.alias("at"))
    keyed = keyed.select("fingerprint", "at.table", "at.key")
    shared = keyed.groupBy("table", "key").agg(F.count("*").alias("members")).where("members > 1")
    slices = F.ceil(F.col("members") / SLICE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    pairs = (
        keyed.join(shared, ["table", "key"])
        .withColumn("slices", slices)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .groupBy("table", "key", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    return pairs.select("members").mapInArrow(_links(radius), "src long, dst long").distinct()


def _grouped(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """(id, version, fingerprint, component_id); ``version`` is a hash of the text."""
    ids = docs.schema[id_col].dataType.simpleString()
    text = F.col(text_col)
    prints = saved(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
        .mapInArrow(_fingerprints(shingle_words), f"id {ids}, version long, fingerprint long"),
        "fingerprints",
    )
    links = saved(fingerprint_links(prints, radius), "fingerprint-links")
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    linked = connected_components(both.select(F.col("src").alias("id")).distinct(), both)
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    groups = firsts.join(
        linked.select(F.col("id").alias("fingerprint"), "component"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    groups = saved(groups, "fingerprint-groups")
    # Written before each join, so that Spark can split it where a group or fingerprint has many rows.
    smallest = saved(groups.groupBy("component").agg(F.min("first").alias("component_id")), "smallest-ids")
    named = saved(groups.join(smallest, "component").select("fingerprint", "component_id"), "named-groups")
    return prints.join(named, "fingerprint").select("id", "version", "fingerprint", "component_id")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings
) -> DataFrame:
    """Each row's (``id_col``, fingerprint, component_id).

    ``component_id`` is the smallest id reachable over links of at most
    ``radius`` differing bits between fingerprints of ``shingle_words`` words. A null
    text counts as empty; empty texts share the zero fingerprint and so one group.
    Repeated rows are all returned. Rows without an id take part, but never name a
    group unless all its rows lack one. All shingles of a text count, however long it is.
    """
    return _grouped(docs, id_col, text_col, **settings).select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings
) -> DataFrame:
    """``docs`` without those rows whose group holds a smaller id.

    Other texts under the same id are judged by themselves. A row without an id goes
    if its group has one; what is equal in id and text stays or goes together.
    """
    groups = _grouped(docs, id_col, text_col, **settings)
    surplus = groups.where("not id <=> component_id").select("id", "version").distinct()
    same = docs[id_col].eqNullSafe(surplus["id"]) & (F.xxhash64(docs[text_col]) == surplus["version"])
    return docs.join(surplus, same, "left_anti")


def near_duplicate_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    hex_print = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_print.alias("fingerprint"), "component_id")
