"""Era-neutral points and the most dominant drivers and teams.

Points systems changed many times, so raw points do not compare across
seasons. Calculated points give every top-ten finish the same value in every
season (11 for a win down to 1 for tenth); averages over a minimum number of
such finishes then rank drivers and teams across eras.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.plans.ingest import Tables
from pitlane.plans.sql_snippets import ENTRIES, FULL_NAME
from pitlane.plans.standings import entries, race_calendar

# Finishing positions that score calculated points, and the points for first place.
SCORING_POSITIONS = 10
POINTS_FOR_WIN = 11
# Fewest scoring finishes a driver or team needs to be ranked.
MIN_DRIVER_FINISHES = 50
MIN_TEAM_FINISHES = 100


def calculated_race_results(
    entries_df: DataFrame, drivers: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Top-ten finishes with their calculated points (11 - position).

    Entries are results once per result id in listed races. Driver and team
    names are NULL when unlisted.
    """
    names = drivers.select("driver_id", F.col("name").alias("driver_name"))
    teams = constructors.select("constructor_id", F.col("name").alias("team"))
    return (
        entries_df.where(F.col("position").between(1, SCORING_POSITIONS))
        .join(names, "driver_id", "left")
        .join(teams, "constructor_id", "left")
        .select(
            "race_year", "race_id", "driver_id", "driver_name", "constructor_id", "team",
            "position", "points",
            (F.lit(POINTS_FOR_WIN) - F.col("position")).alias("calculated_points"),
        )
    )


def _dominance(calculated: DataFrame, key: str, min_finishes: int) -> DataFrame:
    totals = calculated.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("finishes"),
        F.sum("calculated_points").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )
    # A distributed range sort orders the ranking; no single task sees all rows.
    return totals.where(F.col("finishes") >= min_finishes).orderBy(
        F.desc("avg_points"), F.asc(key)
    )


def dominant_drivers(calculated: DataFrame, min_finishes: int = MIN_DRIVER_FINISHES) -> DataFrame:
    """Drivers with enough scoring finishes, highest average calculated points first."""
    return _dominance(calculated, "driver_id", min_finishes)


def dominant_teams(calculated: DataFrame, min_finishes: int = MIN_TEAM_FINISHES) -> DataFrame:
    """Teams with enough scoring finishes, highest average calculated points first."""
    return _dominance(calculated, "constructor_id", min_finishes)


def _calculated(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables.from_parquet(spark, source_dir)
    scoring = t.processed("results").where(F.col("position").between(1, SCORING_POSITIONS))
    e = entries(scoring, race_calendar(t.raw("races")))
    return calculated_race_results(e, t.processed("drivers"), t.processed("constructors"))


def calculated_race_results_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-ten finishes on a uniform points scale."""
    return _calculated(spark, source_dir)


def dominant_drivers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers ranked by average calculated points."""
    return dominant_drivers(_calculated(spark, source_dir))


def dominant_teams_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams ranked by average calculated points."""
    return dominant_teams(_calculated(spark, source_dir))


# Reference query for calculated_race_results.
CALCULATED_RACE_RESULTS_SQL = f"""
SELECT races.year AS race_year, e.raceId AS race_id, e.driverId AS driver_id,
       {FULL_NAME} AS driver_name, e.constructorId AS constructor_id, c.name AS team,
       e.position, e.points, {POINTS_FOR_WIN} - e.position AS calculated_points
FROM {ENTRIES} e JOIN races ON e.raceId = races.raceId
LEFT JOIN drivers ON e.driverId = drivers.driverId
LEFT JOIN constructors c ON e.constructorId = c.constructorId
WHERE e.position BETWEEN 1 AND {SCORING_POSITIONS}
"""


def _dominance_sql(key: str, min_finishes: int) -> str:
    return f"""
SELECT {key}, count(*) AS finishes, sum(calculated_points) AS total_points,
       avg(calculated_points) AS avg_points
FROM ({CALCULATED_RACE_RESULTS_SQL}) WHERE {key} IS NOT NULL GROUP BY 1
HAVING count(*) >= {min_finishes}
"""


# Reference queries for dominant_drivers and dominant_teams.
DOMINANT_DRIVERS_SQL = _dominance_sql("driver_id", MIN_DRIVER_FINISHES)
DOMINANT_TEAMS_SQL = _dominance_sql("constructor_id", MIN_TEAM_FINISHES)
