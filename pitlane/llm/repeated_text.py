"""Removing long byte strings that occur more than once, after suffix sorting by blocks.

A full suffix array of a large collection doesn't fit anywhere, and only equal
strings have to meet. So:

1. Positions in a difference cover (14 of every 183) stand for all suffixes: any
   two positions have a shift below 183 that takes both into the cover. The
   string that follows a covered position and lies in every long string around
   it is looked up first. This settles long ties before the main sort.
2. Only starts close to such a repeated string can begin a long repeat. Their
   strings of ``length`` bytes are sorted, one bucket of keys at a time.

Strings are sorted and compared by rolling hashes. These are as long as the
collection demands (72 bits up to 2 GB of text, 128 from 9 TB), so that the chance of
even one false match anywhere stays below 1 in 1000.
Blocks of documents send each distinct key once, so a string found in a third
of all documents is as cheap as others, and get back one bit for each key.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import read_table, text_bytes

LENGTH = 400
BLOCK_BYTES = 2 << 20
BUCKET_BYTES = 8 << 20
# Bytes of a text that are hashed at a time.
SEGMENT_BYTES = 2 << 20

# Every number is a difference of two of these, modulo 183.
COVER = (0, 1, 3, 16, 23, 28, 42, 76, 82, 86, 119, 137, 154, 175)
PERIOD = 183

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MESSAGE = "bucket int, block int, keys binary, rest binary, twice binary"


def _powers(base: int, count: int) -> np.ndarray:
    """The powers of ``base`` from 0 to ``count - 1``, modulo 2^64."""
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Block:
    """Documents of one block, joined, with hashes of any string in them."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        self.ids = table.column("id")
        texts = [text or b"" for text in table.column("text").to_pylist()]
        self.data = b"".join(texts)
        self.ends = np.cumsum([0, *map(len, texts)])

    def hashes(self, starts: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
        """Hashes of the strings of ``length`` bytes at the ascending ``starts``.

        Each ``seed`` gives independent hashes. Works through the text by ``SEGMENT_BYTES``, however long it is.
        """
        letters = np.random.default_rng(seed).integers(0, 1 << 64, 256, np.uint64)
        most = min(len(self.data), SEGMENT_BYTES + length)
        powers, shifts = _powers(_BASE, most), _powers(_INVERSE, most)
        found = np.empty(len(starts), np.uint64)
        sums = np.zeros(most + 1, np.uint64)
        for begin in range(0, len(self.data), SEGMENT_BYTES):
            first, last = np.searchsorted(starts, [begin, begin + SEGMENT_BYTES])
            if first == last:
                continue
            octets = np.frombuffer(self.data, np.uint8)[begin:begin + SEGMENT_BYTES + length]
            np.cumsum(letters[octets] * powers[:len(octets)], out=sums[1:len(octets) + 1])
            own = starts[first:last] - begin
            found[first:last] = (sums[own + length] - sums[own]) * shifts[own]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        found ^= found >> np.uint64(32)
        return found

    def inside(self, length: int) -> np.ndarray:
        """For each position whether a string of ``length`` bytes there stays in its document."""
        fits = np.ones(len(self.data), bool)
        for start, end in zip(self.ends, self.ends[1:]):
            fits[max(start, end - length + 1):end] = False
        return fits

    def cover(self, length: int) -> np.ndarray:
        """Covered positions that are followed by ``length`` bytes of their document."""
        rounds = np.arange(0, len(self.data), PERIOD)[:, None]
        places = (rounds + np.array(COVER)).ravel()
        places = places[places < len(self.data)]
        return places[self.inside(length)[places]]


def marked(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the ranges."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(ends, size), -1)
    return np.cumsum(steps[:-1], dtype=np.int32) > 0


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as steps, byte by byte of all steps, which compresses well in a shuffle."""
    steps = np.diff(keys, prepend=keys.dtype.type(0))
    return steps.view(np.uint8).reshape(len(keys), -1).T.tobytes()


def unpack_keys(data: bytes, kind: type) -> np.ndarray:
    octets = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(octets.T).view(kind).ravel(), dtype=kind)


def rest_kind(total: int) -> np.dtype:
    """Type of the hash bits beyond the first 64, for ``total`` bytes of text.

    There are under ``total ** 2 / 2`` pairs of strings, so 10 bits more than
    their number needs leave a chance of 1 in 2048 that any two differ unnoticed.
    """
    bits = 2 * math.log2(max(2, total)) + 10 - 64
    return np.dtype(f"u{next((size for size in (1, 2, 4) if 8 * size >= bits), 8)}")


def sort_pairs(keys: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts the pairs (key, rest), and whether each one equals the one before."""
    order = np.argsort(keys)
    same_key = np.diff(keys[order]) == 0
    same_rest = np.diff(rest[order]) == 0
    if (same_key & ~same_rest).any():
        order = np.lexsort((rest, keys))
        same_rest = np.diff(rest[order]) == 0
    return order, np.concatenate([np.zeros(min(1, len(keys)), bool), same_key & same_rest])


def rank_pairs(keys: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct pair is found, in sorted order, and the rank of every pair among them."""
    order, again = sort_pairs(keys, rest)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(~again) - 1
    return order[~again], ranks


def _messages(
    block: int, keys: np.ndarray, rest: np.ndarray | None, twice: np.ndarray, bucket_bits: int
) -> pa.Table:
    """Sorted distinct keys dealt to buckets, with a bit for those met twice in the block.

    Without ``rest``, keys have 32 bits below their bucket.
    """
    shift = np.uint64(32 if rest is None else 64 - bucket_bits)
    buckets = (keys >> shift).astype(np.int32) if bucket_bits else np.zeros(len(keys), np.int32)
    names, firsts = np.unique(buckets, return_index=True)
    rows = []
    for name, start, end in zip(names, firsts, [*firsts[1:], len(keys)]):
        own = keys[start:end]
        rows.append({
            "bucket": int(name), "block": block,
            "keys": pack_keys(own.astype(np.uint32) if rest is None else own),
            "rest": b"" if rest is None else rest[start:end].tobytes(),
            "twice": np.packbits(twice[start:end]).tobytes(),
        })
    return pa.Table.from_pylist(rows, _MESSAGE_ARROW)


_MESSAGE_ARROW = pa.schema([
    ("bucket", pa.int32()), ("block", pa.int32()),
    ("keys", pa.binary()), ("rest", pa.binary()), ("twice", pa.binary()),
])


def find_repeated(table: pa.Table, kind: np.dtype | None) -> pa.Table:
    """Answers of a bucket: for each block, which of its keys occur elsewhere or twice.

    ``kind`` is the type of the bits beyond the first 64; None stands for 32-bit keys.
    """
    if table.column("bucket")[0].as_py() < 0:
        return table
    sent = [
        unpack_keys(keys, np.uint32 if kind is None else np.uint64)
        for keys in table.column("keys").to_pylist()
    ]
    keys = np.concatenate(sent)
    if kind is None:
        rest = np.zeros(len(keys), np.uint8)
    else:
        rest = np.frombuffer(b"".join(table.column("rest").to_pylist()), kind)
    order, again = sort_pairs(keys, rest)
    found = np.zeros(len(keys), bool)
    found[order[again]] = True
    found[order[np.flatnonzero(again) - 1]] = True
    ends = np.cumsum([len(own) for own in sent])
    flags = [
        np.packbits(own | np.unpackbits(np.frombuffer(twice, np.uint8), count=len(own)).astype(bool))
        for own, twice in zip(np.split(found, ends[:-1]), table.column("twice").to_pylist())
    ]
    return pa.table([
        table.column("bucket"), table.column("block"),
        pa.array([bits.tobytes() for bits in flags], pa.binary()),
        pa.array([b""] * len(sent), pa.binary()),
        pa.array([len(own).to_bytes(8, "little") for own in sent], pa.binary()),
    ], schema=_MESSAGE_ARROW)


def _answers(table: pa.Table) -> np.ndarray:
    """One flag for each distinct key that the block has sent, in the order of the keys."""
    rows = sorted(
        (row for row in table.to_pylist() if row["bucket"] >= 0), key=lambda row: row["bucket"]
    )
    flags = [
        np.unpackbits(np.frombuffer(row["keys"], np.uint8),
                      count=int.from_bytes(row["twice"], "little")).astype(bool)
        for row in rows
    ]
    return np.concatenate(flags) if flags else np.zeros(0, bool)


class _Steps:
    """What is done to a block, in order: send the cover, send the starts, cut the text."""

    def __init__(self, length: int, total: int):
        self.length = length
        self.bucket_bits = max(0, math.ceil(math.log2(max(1, total / BUCKET_BYTES))))
        self.rest = rest_kind(total)
        # Lies in every string of ``length`` bytes that starts up to PERIOD - 1 bytes earlier.
        self.core = length - PERIOD + 1

    def _cover_keys(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        places = block.cover(self.core)
        # 32 bits beside the bucket: a chance match only adds starts to the main sort.
        return places, block.hashes(places, self.core) >> np.uint64(32 - self.bucket_bits)

    def _start_keys(self, block: Block, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rest = block.hashes(starts, self.length, seed=2).astype(self.rest)
        return block.hashes(starts, self.length), rest

    def send_cover(self, table: pa.Table) -> pa.Table:
        _, keys = self._cover_keys(Block(table))
        keys, counts = np.unique(keys, return_counts=True)
        return _messages(table.column("block")[0].as_py(), keys, None, counts > 1, self.bucket_bits)

    def send_starts(self, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return pa.Table.from_pylist([], _MESSAGE_ARROW)
        block = Block(table)
        places, keys = self._cover_keys(block)
        _, order = np.unique(keys, return_inverse=True)
        places = places[_answers(answers)[order]]
        near = marked(len(block.data), np.maximum(places - PERIOD + 1, 0), places + 1)
        near &= block.inside(self.length)
        number = table.column("block")[0].as_py()
        keys, rest = self._start_keys(block, np.flatnonzero(near))
        firsts, ranks = rank_pairs(keys, rest)
        sent = _messages(number, keys[firsts], rest[firsts], np.bincount(ranks) > 1, self.bucket_bits)
        # The block's own note of its starts travels along, under a bucket of its own.
        steps = np.flatnonzero(np.diff(near, prepend=False, append=False)).astype(np.uint32)
        note = {"bucket": -1 - number, "block": number, "keys": steps.tobytes(), "rest": b"", "twice": b""}
        return pa.concat_tables([sent, pa.Table.from_pylist([note], _MESSAGE_ARROW)])

    def cut(self, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table) if table.num_rows else None
        if block is None:
            return pa.Table.from_pylist([], pa.schema([("id", table.schema.field("id").type), *_CUT]))
        note = [row["keys"] for row in answers.to_pylist() if row["bucket"] < 0]
        bounds = np.frombuffer(note[0], np.uint32).astype(np.int64) if note else np.zeros(0, np.int64)
        starts = np.flatnonzero(marked(len(block.data), bounds[::2], bounds[1::2]))
        if len(starts):
            _, ranks = rank_pairs(*self._start_keys(block, starts))
            starts = starts[_answers(answers)[ranks]]
        gone = marked(len(block.data), starts, starts + self.length)
        data = np.frombuffer(block.data, np.uint8)
        rows = []
        for start, end in zip(block.ends, block.ends[1:]):
            own = gone[start:end]
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
            rows.append({
                "n_bytes": int(end - start),
                "removed": [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])],
                "kept": data[start:end][~own].tobytes() if edges else block.data[start:end],
            })
        kept = pa.Table.from_pylist(rows, pa.schema(_CUT))
        return kept.add_column(0, "id", block.ids)


_CUT = [
    pa.field("n_bytes", pa.int64()),
    pa.field("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    pa.field("kept", pa.binary()),
]


def remove_repeated_strings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """(id, n_bytes, removed, kept) for each row of ``docs``.

    Every byte goes that lies in a string of ``length`` bytes which also starts
    elsewhere, in the same document or another; strings are judged on the
    input. ``removed`` has the maximal runs (bytes, end exclusive) and ``kept``
    the remaining bytes. A null text counts as empty. Repeated rows are copies
    of each other, so what is long enough in them goes. A task holds a text whole, with a few
    bytes of notes for each of its bytes, and more for those that are repeated.
    """
    if length < 2 * PERIOD:
        raise ValueError(f"length must be at least {2 * PERIOD}")
    total = text_bytes(docs, text_col)
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    steps = _Steps(length, total)
    # With the text, since an id may be missing or shared by many rows.
    block = F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).cast("int")
    texts = docs.select(
        block.alias("block"), F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")
    )
    texts = texts.repartition("block")

    def sort_buckets(sent: DataFrame, kind: np.dtype | None) -> DataFrame:
        return sent.groupBy("bucket").applyInArrow(lambda keys: find_repeated(keys, kind), _MESSAGE)

    cover = sort_buckets(texts.groupBy("block").applyInArrow(lambda docs: steps.send_cover(docs), _MESSAGE), None)
    starts = sort_buckets(
        texts.groupBy("block").cogroup(cover.groupBy("block")).applyInArrow(
            lambda docs, answers: steps.send_starts(docs, answers), _MESSAGE
        ),
        steps.rest,
    )
    kind = docs.schema[id_col].dataType.simpleString()
    result = f"id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return texts.groupBy("block").cogroup(starts.groupBy("block")).applyInArrow(
        lambda docs, answers: steps.cut(docs, answers), result
    )


def repeated_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of every document that lie in a repeated string of 400 bytes, and what stays."""
    cut = remove_repeated_strings(read_table(spark, source_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
