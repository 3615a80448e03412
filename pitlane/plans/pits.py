"""Pit stop summaries, team pit crew rankings and duration checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.functions.expressions import LAP_TIME_REGEX, SECONDS_REGEX, duration_ms
from pitlane.operators.quantiles import exact_median
from pitlane.plans.ingest import Tables
from pitlane.plans.standings import race_calendar

PIT_COLUMNS = ("race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds")


def distinct_stops(pit_stops: DataFrame) -> DataFrame:
    """Pit stop rows with exact repeats collapsed."""
    return pit_stops.select(*PIT_COLUMNS).dropDuplicates()


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Per driver and race: stops, total, fastest and longest stop time."""
    return distinct_stops(pit_stops).groupBy("race_id", "driver_id").agg(
        F.count_distinct("stop").alias("stops"),
        F.sum(F.col("milliseconds").cast("long")).alias("total_ms"),
        F.min("milliseconds").alias("fastest_ms"),
        F.max("milliseconds").alias("longest_ms"),
    )


def race_teams(results: DataFrame) -> DataFrame:
    """(race_id, driver_id, constructor_id): a driver's team in a race, from the smallest result id."""
    first = F.min(F.struct("result_id", "constructor_id"))
    return (
        results.where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(first.getField("constructor_id").alias("constructor_id"))
    )


def pit_crew_ranking(pit_stops: DataFrame, results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Teams ranked per season by their median stop time (smallest first).

    A stop's team is that of the driver's results row in the race with the
    smallest result id. Medians are exact and computed over distinct stop
    times with counts, so a busy team's season is never held in memory.
    """
    stops = (
        distinct_stops(pit_stops)
        .join(race_teams(results), ["race_id", "driver_id"], "inner")
        .join(calendar.select("race_id", "race_year"), "race_id", "inner")
    )
    per_team = exact_median(
        stops, ["race_year", "constructor_id"], "milliseconds", "median_ms", count="stops"
    )
    rank = F.rank().over(Window.partitionBy("race_year").orderBy(F.asc_nulls_last("median_ms")))
    return per_team.select("race_year", "constructor_id", "stops", "median_ms", rank.alias("rank"))


CLOCK_REGEX = "^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"
# Stops are looked up by the stretches of time that they touch.
STRETCH_MS = 60_000


def pit_lane_overlaps(pit_stops: DataFrame) -> DataFrame:
    """Pairs of different drivers' stops in one race that share some time.

    Of two such stops the later one begins while the other lasts. Each stop is
    therefore listed under every minute that it touches, and meets only the stops
    that begin in one of these: no stop is compared with all others of its race.
    A pair is found once, however long both last. Stops without a valid clock time
    are left out.
    """
    h, m, s = (F.regexp_extract("time", CLOCK_REGEX, i).cast("long") for i in (1, 2, 3))
    stops = (
        distinct_stops(pit_stops)
        .where(F.col("time").rlike(CLOCK_REGEX) & (F.col("milliseconds") > 0) & F.col("driver_id").isNotNull())
        .select("race_id", "driver_id", "stop", (1000 * (60 * (60 * h + m) + s)).alias("begin"), "milliseconds")
        .withColumn("end", F.col("begin") + F.col("milliseconds"))
        .drop("milliseconds")
    )
    first = F.floor(F.col("begin") / STRETCH_MS)
    touched = F.sequence(first, F.floor((F.col("end") - 1) / STRETCH_MS))
    lasting = stops.select(
        "race_id", F.explode(touched).alias("stretch"),
        *(F.col(name).alias(f"other_{name}") for name in ("driver_id", "stop", "begin", "end")),
    )
    meet = stops.withColumn("stretch", first).join(lasting, ["race_id", "stretch"]).where(
        (F.col("other_end") > F.col("begin"))
        & (F.col("driver_id") != F.col("other_driver_id"))
        # Of stops that begin together, the smaller driver id counts as the earlier one.
        & (F.struct("other_begin", "other_driver_id") < F.struct("begin", "driver_id"))
    )
    swap = F.col("driver_id") < F.col("other_driver_id")

    def either(name: str, smaller: bool) -> F.Column:
        own, other = F.col(name), F.col(f"other_{name}")
        return F.when(swap == F.lit(smaller), own).otherwise(other)

    return meet.select(
        "race_id",
        either("driver_id", True).alias("driver_a"), either("stop", True).alias("stop_a"),
        either("driver_id", False).alias("driver_b"), either("stop", False).alias("stop_b"),
        (F.least("end", "other_end") - F.col("begin")).alias("overlap_ms"),
    )


def pit_lane_overlaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cars that stood in the pits at the same time."""
    return pit_lane_overlaps(Tables.from_parquet(spark, source_dir).processed("pit_stops"))


# Reference query for pit_lane_overlaps.
PIT_LANE_OVERLAPS_SQL = """
WITH s AS (
  SELECT *, epoch_ms(CAST('1970-01-01 ' || time AS TIMESTAMP)) AS begin_ms FROM (SELECT DISTINCT * FROM pit_stops)
  WHERE regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
)
SELECT a.raceId AS race_id, a.driverId AS driver_a, a.stop AS stop_a, b.driverId AS driver_b, b.stop AS stop_b,
       least(a.begin_ms + a.milliseconds, b.begin_ms + b.milliseconds) - greatest(a.begin_ms, b.begin_ms) AS overlap_ms
FROM s a JOIN s b ON a.raceId = b.raceId AND a.driverId < b.driverId
WHERE least(a.begin_ms + a.milliseconds, b.begin_ms + b.milliseconds) > greatest(a.begin_ms, b.begin_ms)
"""


def pit_duration_check(pit_stops: DataFrame) -> DataFrame:
    """Distinct stops whose duration text is missing, malformed or disagrees with ms."""
    parsed = duration_ms("duration")
    reason = (
        F.when(F.col("duration").isNull(), "missing_duration")
        .when(~F.col("duration").rlike(f"{SECONDS_REGEX}|{LAP_TIME_REGEX}"), "bad_text")
        .when(~parsed.eqNullSafe(F.col("milliseconds")), "mismatch")
    )
    return (
        distinct_stops(pit_stops)
        .select("race_id", "driver_id", "stop", "duration", "milliseconds", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def pit_stop_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stops per driver and race."""
    return pit_stop_summary(Tables.from_parquet(spark, source_dir).processed("pit_stops"))


def pit_crew_ranking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams ranked by median pit stop time per season."""
    t = Tables.from_parquet(spark, source_dir)
    return pit_crew_ranking(
        t.processed("pit_stops"), t.processed("results"), race_calendar(t.raw("races"))
    )


def pit_duration_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pit stops whose duration text and milliseconds disagree."""
    return pit_duration_check(Tables.from_parquet(spark, source_dir).processed("pit_stops"))


# Reference query for pit_stop_summary.
PIT_STOP_SUMMARY_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT stop) AS stops,
       sum(milliseconds) AS total_ms, min(milliseconds) AS fastest_ms,
       max(milliseconds) AS longest_ms
FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY 1, 2
"""

# Reference query for pit_crew_ranking.
PIT_CREW_RANKING_SQL = """
WITH team AS (SELECT raceId, driverId, arg_min(constructorId, resultId) AS constructor_id
              FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY 1, 2),
s AS (SELECT r.year AS race_year, t.constructor_id, p.milliseconds
      FROM (SELECT DISTINCT * FROM pit_stops) p
      JOIN team t ON p.raceId = t.raceId AND p.driverId = t.driverId
      JOIN races r ON p.raceId = r.raceId),
m AS (SELECT race_year, constructor_id, count(*) AS stops,
             quantile_cont(milliseconds, 0.5) AS median_ms FROM s GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY median_ms NULLS LAST) AS INTEGER)
          AS rank
FROM m
"""

# Reference query for pit_duration_check.
PIT_DURATION_CHECK_SQL = """
WITH p AS (
  SELECT DISTINCT raceId AS race_id, driverId AS driver_id, stop, duration, milliseconds
  FROM pit_stops),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(duration, '[0-9]+\\.[0-9]{3}')
           THEN CAST(split_part(duration, '.', 1) AS BIGINT) * 1000
                + CAST(split_part(duration, '.', 2) AS BIGINT)
         WHEN regexp_full_match(duration, '[0-9]+:[0-5][0-9]\\.[0-9]{3}')
           THEN CAST(split_part(duration, ':', 1) AS BIGINT) * 60000
                + CAST(split_part(split_part(duration, ':', 2), '.', 1) AS BIGINT) * 1000
                + CAST(split_part(duration, '.', 2) AS BIGINT) END AS ms
  FROM p)
SELECT race_id, driver_id, stop, duration, milliseconds,
       CASE WHEN duration IS NULL THEN 'missing_duration' WHEN ms IS NULL THEN 'bad_text'
            ELSE 'mismatch' END AS reason
FROM v WHERE duration IS NULL OR ms IS NULL OR ms IS DISTINCT FROM milliseconds
"""
