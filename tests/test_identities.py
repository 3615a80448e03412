"""Mistyped names against an edit distance for every pair, and merging of driver ids."""

import random

from pitlane.plans.identities import REFERRING, merge_duplicate_drivers, merge_duplicate_drivers_job, similar_names
from pitlane.plans.ingest import Tables
from tests.helpers import data_dir


def one_error_apart(a, b):
    """Whether one added, missing or replaced character, or a swap of neighbours, makes the texts equal."""
    if len(a) == len(b):
        differ = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
        swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
        return len(differ) == 1 or swapped
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_pairs_of_similar_names(spark):
    rng = random.Random(4)
    names = ["", "a", "b", "é", "🏁x", "x🏁", "ab", "ba", "long " * 60, "long " * 59 + "lnog "]
    names += ["".join(rng.choice("aé🏁 ") for _ in range(rng.randint(1, 5))) for _ in range(120)]
    rows = [(i, name) for i, name in enumerate(names)] + [(3, "é"), (500, None), (None, "a")]
    want = {
        (i, j): int(a != b) for i, a in enumerate(names) for j, b in enumerate(names)
        if i < j and (a == b or one_error_apart(a, b))
    }
    got = similar_names(spark.createDataFrame(rows, "driver_id long, name string")).collect()
    assert len(want) > 300 and 0 in want.values()
    assert sorted(map(tuple, got)) == sorted((*pair, errors) for pair, errors in want.items())


def test_merged_tables(spark, tmp_path):
    t = Tables.from_parquet(spark, data_dir("sf0.01"))
    again = merge_duplicate_drivers_job(spark, data_dir("sf0.01"), str(tmp_path))
    first = {r.driver_id: r for r in again.collect()}
    assert first and all(r.kept_id < r.driver_id for r in first.values())
    merged = Tables.from_parquet(spark, str(tmp_path))
    assert merged.raw("drivers").count() == t.raw("drivers").count() - len(first)
    for name in REFERRING:
        before, after = t.raw(name), merged.raw(name)
        assert before.drop("driverId").exceptAll(after.drop("driverId")).isEmpty()
        assert after.count() == before.count()
        assert after.where(after.driverId.isin(list(first))).isEmpty()
        assert sum(r[f"{name}_rows"] for r in first.values()) == before.where(before.driverId.isin(list(first))).count()
    second = merge_duplicate_drivers(
        merged.raw("drivers"), {name: merged.raw(name) for name in REFERRING}, str(tmp_path / "second")
    )
    assert second.isEmpty()
