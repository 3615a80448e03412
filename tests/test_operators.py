"""Table operators on hand-built rows."""

import pytest
from pitlane.operators.joins import cross_join, join_on_key
from pitlane.operators.profiling import describe_columns
from pitlane.operators.transforms import conform, sort_ascending


def test_conform_fails_on_a_misspelt_column(spark):
    df = spark.createDataFrame([(1, "a")], "circuitId BIGINT, name STRING")
    assert conform(df, {"circuit_id": "circuitId"}).columns == ["circuit_id"]
    with pytest.raises(Exception):
        conform(df, {"circuit_id": "circuitIdd"}).collect()


def test_join_prefixes_clashing_columns(spark):
    # Made-up circuits and races for the test.
    circuits = spark.createDataFrame([(1, "Monza"), (2, "Spa")], "circuit_id INT, name STRING")
    races = spark.createDataFrame([(10, 1, "GP"), (11, None, "X")], "race_id INT, circuit_id INT, name STRING")
    full = join_on_key(circuits, races, "circuit_id", "full", "circuits_", "races_")
    assert set(full.columns) == {"circuit_id", "circuits_name", "race_id", "races_name"}
    assert full.count() == 3
    semi = join_on_key(circuits, races, "circuit_id", "left_semi")
    assert [r.name for r in semi.collect()] == ["Monza"]
    anti = join_on_key(races, circuits, "circuit_id", "left_anti")
    assert [r.race_id for r in anti.collect()] == [11]


def test_cross_join_requires_distinct_names(spark):
    a = spark.createDataFrame([(1,), (2,)], "x INT")
    b = spark.createDataFrame([(1,), (2,), (3,)], "y INT")
    assert cross_join(a, b).count() == 6
    with pytest.raises(ValueError):
        cross_join(a, a)


def test_sort_puts_nulls_first(spark):
    df = spark.createDataFrame([(2, 1), (None, None), (1, 5)], "a INT, b INT")
    assert [r.a for r in sort_ascending(df, "a", "b").collect()] == [None, 1, 2]


def test_describe_columns_types(spark):
    df = spark.createDataFrame(
        [(1, "10", "b"), (3, "x", "a"), (None, "2.5", None)], "n INT, s STRING, t STRING"
    )
    prof = {r.column_name: r for r in describe_columns(df, "t").collect()}
    assert (prof["n"].non_null, prof["n"].mean, prof["n"].min_value, prof["n"].max_value) == (
        2, 2.0, "1", "3")
    assert prof["s"].mean == pytest.approx(6.25) and prof["s"].min_value == "10"
    assert prof["t"].mean is None and prof["t"].stddev is None
    assert prof["n"].stddev == pytest.approx(2 ** 0.5)


def test_exact_median_odd_even_and_nulls(spark):
    from pitlane.operators.quantiles import exact_median

    df = spark.createDataFrame(
        [("a", 1), ("a", 5), ("a", 3), ("b", 4), ("b", 1), ("b", 4), ("b", 10), ("c", None),
         ("d", 7), ("d", 7)],
        "g STRING, v INT",
    )
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    assert got == {"a": 3.0, "b": 4.0, "c": None, "d": 7.0}


def test_audit_stamps(spark):
    from pitlane.operators.transforms import add_audit_columns

    df = spark.range(3)
    stamped = add_audit_columns(df, "live").select("data_source", "ingestion_date").distinct()
    assert stamped.count() == 1 and stamped.first().data_source == "live"
    assert add_audit_columns(df).first().data_source == ""
