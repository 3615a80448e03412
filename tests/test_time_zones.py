"""Times and time texts read the same in every session, and odd texts never stop a job."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitlane.functions.expressions import duration_ms, lap_time_ms, load_time, race_timestamp
from pitlane.operators.graph import connected_components
from pitlane.plans.networks import driver_pagerank
from pitlane.plans.pits import pit_duration_check
from pitlane.plans.quality import lap_time_text_check


@pytest.fixture(params=["UTC", "Europe/Berlin"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_race_times_ignore_the_session_zone(spark, zone):
    # Berlin's clocks skip 02:00 to 03:00 on 28 March 2021.
    rows = [("2021-03-28", "02:30:00"), ("2021-02-30", "10:00:00"), ("2021-03-28", "14:00"), ("2021-03-28", "02:30:00\n"), (None, "x")]
    got = spark.createDataFrame(rows, "d string, t string").select(race_timestamp("d", "t")).collect()
    assert [r[0] for r in got] == [dt.datetime(2021, 3, 28, 2, 30), None, None, None, None]


def test_load_time_is_utc(spark, zone):
    stamp = spark.range(1).select(load_time().alias("t")).first().t
    assert abs(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - stamp) < dt.timedelta(minutes=2)


def test_odd_time_texts(spark):
    long = "99999999999999999999:11.111"
    texts = ["1:02.003", "1:02.003\n", long, "99999999:00.000", "99999999999999999999.111", "2.500", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(lap_time_ms("t")).collect()] == [62003] + [None] * 7
    assert [r[0] for r in df.select(duration_ms("t")).collect()] == [62003, None, None, None, None, 2500, None, None]
    laps = df.select(
        F.lit(1).alias("race_id"), F.lit(1).alias("driver_id"), F.lit(1).alias("lap"), F.lit(1).alias("position"),
        F.col("t").alias("time"), F.lit(62003).alias("milliseconds"),
    )
    reasons = {r.time: r.reason for r in lap_time_text_check(laps).collect()}
    assert reasons == {
        "1:02.003\n": "bad_text", long: "mismatch", "99999999:00.000": "mismatch", None: "missing_time",
        "99999999999999999999.111": "bad_text", "2.500": "bad_text", "": "bad_text",
    }
    stops = laps.withColumnsRenamed({"time": "duration", "lap": "stop"}).withColumns({"lap": F.lit(1), "time": F.lit("x")})
    assert {r.reason for r in pit_duration_check(stops).where("duration like '9999%'").collect()} == {"mismatch"}


def test_long_chains_are_one_component(spark):
    chain = [(i, i + 1) for i in range(700)]
    edges = spark.createDataFrame(chain + [(b, a) for a, b in chain], "src long, dst long")
    labels = connected_components(edges.select(F.col("src").alias("id")), edges)
    assert [r.component for r in labels.select("component").distinct().collect()] == [0]


def test_pagerank_of_no_entries(spark):
    none = spark.createDataFrame([], "result_id long, race_id long, driver_id long, position_order int")
    assert driver_pagerank(none).count() == 0
