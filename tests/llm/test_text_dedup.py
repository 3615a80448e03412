"""Repeated strings, repeated lines and near-duplicates against brute force."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pitlane.llm import near_duplicates, repeated_text
from pitlane.llm.line_dedup import drop_repeated_lines
from tests.llm.samples import SCHEMA, documents

UPPER = {c: c + 32 for c in range(65, 91)}


def removed_bytes(texts, length):
    places = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if places[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        yield gone


def test_cover_takes_any_two_positions():
    cover = repeated_text.COVER
    assert {(a - b) % repeated_text.PERIOD for a in cover for b in cover} == set(range(repeated_text.PERIOD))


@pytest.mark.parametrize("block_bytes", [1 << 21, 3000])
def test_repeated_strings(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 4 * block_bytes)
    monkeypatch.setattr(repeated_text, "SEGMENT_BYTES", block_bytes // 3)
    rows = documents()
    got = repeated_text.remove_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = [(t or "").encode() for _, t, _, _ in rows]
    want = []
    for row, text, gone in zip(rows, texts, removed_bytes(texts, 400)):
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        want.append((row[0], len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g)))
    assert sum(w[2] for w in want) > 1000
    assert sorted(want) == sorted(
        (r.id, r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in got
    )


def test_strings_whose_first_64_bits_clash():
    firsts, ranks = repeated_text.rank_pairs(
        np.array([7, 5, 7, 7, 5], np.uint64), np.array([2, 1, 1, 2, 1], np.uint8)
    )
    assert ranks.tolist() == [2, 0, 1, 2, 0]
    assert len(firsts) == 3 and ranks[firsts].tolist() == [0, 1, 2]

    # Two blocks share the keys 5 and 9, but only 9 with the same further bits.
    sent = [
        repeated_text._messages(block, np.array(keys, np.uint64), np.array(rest, np.uint8), np.array(twice), 0)
        for block, keys, rest, twice in [
            (0, [5, 9], [1, 4], [False, False]), (1, [3, 5, 5, 9], [0, 2, 3, 4], [True, False, False, False])
        ]
    ]
    answers = repeated_text.find_repeated(pa.concat_tables(sent), np.dtype(np.uint8))
    flags = [repeated_text._answers(answers.slice(i, 1)).tolist() for i in range(2)]
    assert flags == [[False, True], [True, False, False, True]]


@pytest.mark.parametrize("total", [0, 10**9, 10**11, 10**14])
def test_hashes_grow_with_the_text(total):
    bits = 64 + 8 * repeated_text.rest_kind(total).itemsize
    assert total ** 2 / 2 / 2.0 ** bits < 1e-3


def test_a_very_long_text(spark):
    rng = np.random.default_rng(0)
    own, shared = (rng.integers(97, 123, size).astype(np.uint8).tobytes().decode() for size in (12_000_000, 1000))
    rows = [(1, own[:9_000_000] + shared + own[9_000_000:], "a", 1), (2, "x" + shared, "a", 1), (3, own[-500:] + "y", "a", 1)]
    got = {r.id: r for r in repeated_text.remove_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [tuple(span) for span in got[1].removed] == [(9_000_000, 9_001_000), (12_000_500, 12_001_000)]
    assert bytes(got[2].kept) == b"x" and bytes(got[3].kept) == b"y"


def test_repeated_strings_of_no_rows(spark):
    assert repeated_text.remove_repeated_strings(spark.createDataFrame([], SCHEMA)).count() == 0


def line_rows():
    shared, other = "  This line is on MANY pages É", "this line is on two pages only"
    rows = [(i, f"{shared}\nown line number {i} of this page\n{shared.lower()}\t" + "\nshort" * 70, 1) for i in range(5)]
    rows += [(9, f"{other}\n\n", 1), (8, f"{other}\nthis line is on many pages É", 1), (7, "THIS LINE IS ON MANY PAGES É", 1)]
    return rows + [(20, None, 1), (21, "", 1), (22, "\n", 1), rows[1]]


def test_repeated_lines(spark):
    rows = line_rows()
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(UPPER)
    holders = defaultdict(list)
    for doc, text, _ in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(doc)
    want = []
    for doc, text, _ in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc]
        want.append((doc, len(lines), len(lines) - len(stay), "\n".join(stay)))
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, dropped int"))
    assert sum(w[2] for w in want) > 8
    assert sorted(want) == sorted((r.document.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in got.collect())


def test_lines_of_long_texts_and_no_rows(spark):
    line = "a line that three documents hold"
    rows = [(i, "\n".join([str(i)] * 50_000 + [line]), 0) for i in range(3)]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, x int"))
    assert sorted((r.document.doc_id, r.n_dropped) for r in got.collect()) == [(0, 1), (1, 1), (2, 0)]
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string, x int")).count() == 0


def simhash(text):
    words = [w for w in (text or "").translate(UPPER).encode().split()]
    if not words:
        return 0
    width = min(3, len(words))
    hashes = [xxhash.xxh64(b" ".join(words[i:i + width]), seed=42).intdigest() for i in range(len(words) - width + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(ids, prints, radius=3):
    group = list(range(len(ids)))
    find = lambda i: i if group[i] == i else find(group[i])
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                group[find(i)] = find(j)
    least = {}
    for i, doc in enumerate(ids):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return [least[find(i)] for i in range(len(ids))]


def test_near_duplicate_groups(spark):
    rows = documents(1)
    prints = [simhash(t) for _, t, _, _ in rows]
    ids = [r[0] for r in rows]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(zip(ids, prints, brute_groups(ids, prints))) == sorted(
        (r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got
    )


@pytest.mark.parametrize("slice_size", [2048, 5])
def test_links_within_radius(spark, monkeypatch, slice_size):
    monkeypatch.setattr(near_duplicates, "SLICE", slice_size)
    rng = np.random.default_rng(0)
    centres = [int(x) for x in rng.integers(-2**63, 2**63, 30)]
    prints = [c ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), False)) for c in centres for _ in range(12)]
    prints = [(p + 2**63) % 2**64 - 2**63 for p in prints]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [(r.src, r.dst) for r in near_duplicates.fingerprint_links(table).collect()]
    assert all((a ^ b) % 2**64 and ((a ^ b) % 2**64).bit_count() <= 3 for a, b in links)
    unique = sorted(set(prints))
    at = {p: i for i, p in enumerate(unique)}
    group = list(range(len(unique)))
    find = lambda i: i if group[i] == i else find(group[i])
    for a, b in links:
        group[find(at[a])] = find(at[b])
    want = brute_groups(unique, [p % 2**64 for p in unique])
    roots = [find(i) for i in range(len(unique))]
    assert len(set(zip(roots, want))) == len(set(roots)) == len(set(want))


@pytest.mark.parametrize("bits, linked", [((0, 63), True), ((61, 62, 63), True), ((60, 61, 62, 63), False)])
def test_links_count_the_highest_bit(bits, linked):
    other = sum(1 << b for b in bits) - 2**64
    assert bool(near_duplicates.spanning_links(np.array([0, other]), 3)) == linked


def test_dropping_near_duplicates(spark):
    docs = spark.createDataFrame(documents(1), SCHEMA)
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in groups}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0




def test_dropping_rows_that_share_an_id_or_have_none(spark):
    copied, other = "a text about boats that sail in the rain", "words on something else, in no way alike"
    rows = [(1, copied, 0), (5, copied, 0), (5, other, 1), (5, copied, 2), (None, copied, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, version int")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(tuple(row) for row in kept.collect()) == [(1, copied, 0), (5, other, 1)]
