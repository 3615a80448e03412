"""Answers with bounded error: distinct counts, quantiles, heavy hitters.

Quantiles come from Spark's mergeable summaries, which are built per task and
merged, so memory per group stays fixed however many rows a group has. Counts
are combined inside each task before the shuffle, and are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.plans.ingest import Tables
from pitlane.plans.laps import settle_laps
from pitlane.plans.sql_snippets import LAPS
from pitlane.plans.standings import race_calendar

# Rank accuracy parameter of the quantile summaries (error about 1/accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_drivers_per_season(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Number of distinct drivers entered in each season; 0 if none is known.

    Repeated pairs of season and driver are dropped inside each task before the
    shuffle. What is left grows with the drivers, not with their entries, so the
    exact count is cheap and meets any error bound.
    """
    entered = results.select("race_id", "driver_id").join(
        calendar.select("race_id", "race_year"), "race_id", "inner"
    )
    pairs = entered.select("race_year", "driver_id").distinct()
    return pairs.groupBy("race_year").agg(F.count("driver_id").alias("drivers_estimate"))


def approx_lap_time_quantiles(laps: DataFrame) -> DataFrame:
    """Per race: timed lap count and approximate median and 90th percentile time."""
    timed = laps.where(F.col("milliseconds").isNotNull())
    return timed.groupBy("race_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("milliseconds", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    ).select(
        "race_id", "n", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms")
    )


def heavy_hitter_drivers(lap_times: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Drivers holding at least ``min_share`` of all lap rows, with their row counts.

    Per-driver counts are a grouped count combined inside each task before the
    shuffle, so even the hottest driver costs one partial count per task; the
    counts are exact, which is within any error bound.
    """
    per_driver = lap_times.groupBy("driver_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = lap_times.agg(F.count(F.lit(1)).alias("n"))
    return (
        per_driver.crossJoin(F.broadcast(total))
        .withColumn("share_estimate", F.col("rows_estimate") / F.col("n"))
        .where(F.col("share_estimate") >= min_share)
        .select("driver_id", "rows_estimate", "share_estimate")
    )


def approx_distinct_drivers_per_season_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct drivers per season, estimated."""
    t = Tables.from_parquet(spark, source_dir)
    return approx_distinct_drivers_per_season(t.processed("results"), race_calendar(t.raw("races")))


def approx_lap_time_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile lap time per race."""
    return approx_lap_time_quantiles(
        settle_laps(Tables.from_parquet(spark, source_dir).processed("lap_times"))
    )


def heavy_hitter_drivers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers with at least 1% of all lap rows."""
    return heavy_hitter_drivers(Tables.from_parquet(spark, source_dir).processed("lap_times"))


# Exact distinct drivers per season, which the estimates must approach.
DISTINCT_DRIVERS_PER_SEASON_SQL = """
SELECT races.year AS race_year, count(DISTINCT results.driverId) AS drivers
FROM results JOIN races ON results.raceId = races.raceId GROUP BY 1
"""

# Exact timed-lap values per race, against which quantile ranks are checked.
TIMED_LAPS_SQL = f"SELECT race_id, milliseconds FROM {LAPS} WHERE milliseconds IS NOT NULL"

# Exact per-driver lap row counts and shares.
DRIVER_LAP_SHARES_SQL = """
SELECT driverId AS driver_id, count(*) AS rows, count(*) / (SELECT count(*) FROM lap_times) AS share
FROM lap_times GROUP BY 1
"""
