"""Row histories over deliveries: every past state can be restored."""

import random

import pytest

from pitlane.plans.history import state_at, take_delivery

SCHEMA = "id long, number int, name string"


def rows(df):
    return sorted(map(str, df.collect()))


def test_any_state_can_be_restored(spark, tmp_path):
    rng = random.Random(3)
    deliveries = [
        [(i, rng.choice([None, 7, 8]), rng.choice(["a", "a ", None])) for i in range(12) if rng.random() < 0.8]
        for _ in range(5)
    ]
    deliveries[2] = []
    root = str(tmp_path / "history")
    for number, delivery in enumerate(deliveries, 1):
        # A repeated row of a delivery counts once.
        history = take_delivery(spark, root, spark.createDataFrame(delivery + delivery[:1], SCHEMA), number)
        before = rows(history)
        again = take_delivery(spark, root, spark.createDataFrame(delivery, SCHEMA), number)
        assert rows(again) == before
    for number, delivery in enumerate(deliveries, 1):
        assert rows(state_at(history, number)) == rows(spark.createDataFrame(delivery, SCHEMA))
    with pytest.raises(ValueError, match="comes after"):
        take_delivery(spark, root, history.select("id", "number", "name"), 2)


def test_a_corrected_delivery_replaces_what_it_said(spark, tmp_path):
    root = str(tmp_path / "history")
    for number, names in ((1, "ab"), (2, "b"), (2, "ac")):
        delivery = spark.createDataFrame([(1, 1, name) for name in names], SCHEMA)
        history = take_delivery(spark, root, delivery, number)
    got = sorted((r.name, r.valid_from, r.valid_to) for r in history.collect())
    assert got == [("a", 1, None), ("b", 1, 1), ("c", 2, None)]
