"""Qualifying analysis: best session times and qualifying against race results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.expressions import lap_time_ms
from pitlane.plans.ingest import Tables
from pitlane.plans.standings import race_calendar


def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    """Each entry's best valid session time and its gap to the race's fastest.

    Only ``m:ss.SSS`` texts count as times. The fastest time per race is an
    aggregate joined back on the race id, so a race's rows are never gathered
    into one window partition.
    """
    once = qualifying.dropDuplicates(["qualify_id"]).select(
        "qualify_id", "race_id", "driver_id",
        F.least(lap_time_ms("q1"), lap_time_ms("q2"), lap_time_ms("q3")).alias("best_ms"),
    )
    pole = once.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    return once.join(pole, "race_id", "left").select(
        "qualify_id", "race_id", "driver_id", "best_ms", "pole_ms",
        F.when(
            F.col("best_ms").isNotNull() & (F.col("pole_ms") != 0),
            (F.col("best_ms") - F.col("pole_ms")) * 100.0 / F.col("pole_ms"),
        ).alias("gap_pct"),
    )


def qualifying_vs_race(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Qualifying position against grid and finishing order, per race and driver.

    The results side of a pair is its row with the smallest result id.
    """
    qual = (
        qualifying.where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(F.min("position").alias("qualifying_position"))
    )
    first = (
        results.where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(F.min(F.struct("result_id", "grid", "position_order")).alias("r"))
    )
    return qual.join(first, ["race_id", "driver_id"], "inner").select(
        "race_id", "driver_id", "qualifying_position",
        F.col("r.grid").alias("grid"), F.col("r.position_order").alias("position_order"),
        (F.col("qualifying_position") - F.col("r.position_order")).alias("places_gained"),
    )


def grid_penalties(qualifying_vs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per season and driver: starts behind the qualifying position, and places lost.

    Built on ``qualifying_vs_race`` rows of listed races; pit-lane starts (grid 0)
    are left out. ``starts`` counts the compared starts, ``penalised`` those
    where the grid is behind the qualifying position, ``places_lost`` the sum of
    grid minus qualifying position over them.
    """
    compared = qualifying_vs.where(F.col("grid") > 0).join(
        calendar.select("race_id", "race_year"), "race_id", "inner"
    )
    lost = F.col("grid") - F.col("qualifying_position")
    return compared.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count(F.when(lost > 0, True)).alias("penalised"),
        F.coalesce(F.sum(F.when(lost > 0, lost.cast("long"))), F.lit(0).cast("long"))
        .alias("places_lost"),
    )


def grid_penalties_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Starts behind the qualifying position per driver and season."""
    t = Tables.from_parquet(spark, source_dir)
    compared = qualifying_vs_race(t.processed("qualifying"), t.processed("results"))
    return grid_penalties(compared, race_calendar(t.raw("races")))


def qualifying_best_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best qualifying times and gaps to pole."""
    return qualifying_best_times(Tables.from_parquet(spark, source_dir).processed("qualifying"))


def qualifying_vs_race_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Qualifying position against the race."""
    t = Tables.from_parquet(spark, source_dir)
    return qualifying_vs_race(t.processed("qualifying"), t.processed("results"))


_MS = (
    "CASE WHEN regexp_full_match({c}, '[0-9]+:[0-5][0-9]\\.[0-9]{{3}}') THEN "
    "CAST(split_part({c}, ':', 1) AS BIGINT) * 60000 "
    "+ CAST(split_part(split_part({c}, ':', 2), '.', 1) AS BIGINT) * 1000 "
    "+ CAST(split_part({c}, '.', 2) AS BIGINT) END"
)

# Reference query for qualifying_best_times.
QUALIFYING_BEST_TIMES_SQL = f"""
WITH q AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
         CAST(least({_MS.format(c='q1')}, {_MS.format(c='q2')}, {_MS.format(c='q3')})
              AS INTEGER) AS best_ms
  FROM (SELECT DISTINCT ON (qualifyId) * FROM qualifying)),
p AS (SELECT race_id, min(best_ms) AS pole_ms FROM q GROUP BY 1)
SELECT q.qualify_id, q.race_id, q.driver_id, q.best_ms, p.pole_ms,
       CASE WHEN q.best_ms IS NOT NULL AND p.pole_ms <> 0
            THEN (q.best_ms - p.pole_ms) * 100.0 / p.pole_ms END
           AS gap_pct
FROM q LEFT JOIN p ON q.race_id = p.race_id
"""

# Reference query for qualifying_vs_race.
QUALIFYING_VS_RACE_SQL = """
WITH q AS (SELECT raceId, driverId, min(position) AS qp FROM qualifying
           WHERE raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY 1, 2),
r AS (SELECT raceId, driverId, arg_min(grid, resultId) AS grid,
             arg_min(positionOrder, resultId) AS po
      FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY 1, 2)
SELECT q.raceId AS race_id, q.driverId AS driver_id, q.qp AS qualifying_position,
       r.grid, r.po AS position_order, q.qp - r.po AS places_gained
FROM q JOIN r ON q.raceId = r.raceId AND q.driverId = r.driverId
"""

# Reference query for grid_penalties.
GRID_PENALTIES_SQL = f"""
WITH v AS ({QUALIFYING_VS_RACE_SQL})
SELECT r.year AS race_year, v.driver_id, count(*) AS starts,
       count(*) FILTER (WHERE v.grid > v.qualifying_position) AS penalised,
       coalesce(sum(v.grid - v.qualifying_position)
                FILTER (WHERE v.grid > v.qualifying_position), 0)::BIGINT AS places_lost
FROM v JOIN races r ON v.race_id = r.raceId
WHERE v.grid > 0
GROUP BY 1, 2
"""
