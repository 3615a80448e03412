"""Column expressions on hand-built rows, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from pitlane.functions import (
    duration_ms,
    equals_ignore_case,
    full_name,
    lap_time_ms,
    name_key,
    race_timestamp,
)


def test_race_timestamp_is_strict(spark):
    # Made-up race dates and start times for the test, most of them malformed.
    rows = [
        ("2021-07-10", "13:10:00", dt.datetime(2021, 7, 10, 13, 10)),
        ("2021-02-30", "13:10:00", None),
        ("2021-07-10", "\\N", None),
        ("2021-07-10", "TBC", None),
        ("2021-07-10", "14:00", None),
        ("2021-07-10", None, None),
        (None, "13:10:00", None),
        ("2021-7-10", "13:10:00", None),
    ]
    df = spark.createDataFrame([r[:2] for r in rows], "d STRING, t STRING")
    got = [r[0] for r in df.select(race_timestamp("d", "t")).collect()]
    assert got == [r[2] for r in rows]


def test_full_name_is_null_when_a_part_is(spark):
    # Made-up names for the test, one with a leading space.
    df = spark.createDataFrame(
        [((" Ana", "Sá"),), (("Bo", None),), (None,)],
        "name STRUCT<forename: STRING, surname: STRING>",
    )
    assert [r[0] for r in df.select(full_name("name")).collect()] == [" Ana Sá", None, None]


def test_time_texts(spark):
    df = spark.createDataFrame(
        [("1:27.452",), ("0:59.999",), ("1:60.000",), ("27.452",), ("\\N",), ("",), (None,),
         ("12:05.3",), ("10:01.001",)],
        "t STRING",
    )
    got = [tuple(r) for r in df.select(lap_time_ms("t"), duration_ms("t")).collect()]
    assert got == [
        (87452, 87452), (59999, 59999), (None, None), (None, 27452), (None, None),
        (None, None), (None, None), (None, None), (601001, 601001),
    ]


def test_name_key_normalises(spark):
    # Made-up names for the test: composed and decomposed accents, case and spaces.
    df = spark.createDataFrame(
        [("José", "Pérez"), (" JOSÉ", "pérez "), ("Jose", None)], "f STRING, s STRING"
    )
    keys = [r[0] for r in df.select(name_key("f", "s")).collect()]
    assert keys[0] == keys[1] and keys[2] is None


def test_equals_ignore_case_counts_spaces(spark):
    df = spark.createDataFrame([("Abu Dhabi Grand Prix",), ("ABU DHABI GRAND PRIX",),
                                ("Abu Dhabi Grand Prix ",)], "n STRING")
    got = [r[0] for r in df.select(equals_ignore_case("n", "abu dhabi grand prix")).collect()]
    assert got == [True, True, False]


def test_load_time_is_one_value(spark):
    from pitlane.functions import load_time

    df = spark.range(1000).repartition(8).select(load_time().alias("t"))
    assert df.select(F.count_distinct("t")).first()[0] == 1
