"""Season, circuit and team statistics built from grouped aggregations.

Large inputs are reduced before they are joined: lap and result rows are
aggregated per race first, and only those per-race counts meet the race
calendar, so the joins handle thousands of rows instead of millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.plans.ingest import Tables
from pitlane.plans.sql_snippets import ENTRIES
from pitlane.plans.standings import entries, race_calendar


def grid_vs_finish(entries_df: DataFrame) -> DataFrame:
    """Per season and driver: classified starts off the grid and mean places gained."""
    starts = entries_df.where(F.col("position").isNotNull() & (F.col("grid") > 0))
    return starts.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.avg((F.col("grid") - F.col("position")).cast("double")).alias("avg_gain"),
    )


def dnf_rate_by_constructor(entries_df: DataFrame) -> DataFrame:
    """Per season and team: entries, unclassified entries and their share."""
    return (
        entries_df.groupBy("race_year", "constructor_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count(F.when(F.col("position").isNull(), True)).alias("not_classified"),
        )
        .withColumn("rate", F.col("not_classified") / F.col("entries"))
    )


def pole_conversion_by_circuit(entries_df: DataFrame) -> DataFrame:
    """Per circuit: races with a pole sitter, and how many the pole sitter won."""
    per_race = (
        entries_df.where(F.col("circuit_id").isNotNull())
        .groupBy("race_id", "circuit_id")
        .agg(
            F.max(F.col("grid") == 1).alias("has_pole"),
            F.max((F.col("grid") == 1) & (F.col("position") == 1)).alias("pole_won"),
        )
        .where("has_pole")
    )
    return (
        per_race.groupBy("circuit_id")
        .agg(
            F.count(F.lit(1)).alias("pole_races"),
            F.count(F.when(F.col("pole_won"), True)).alias("pole_wins"),
        )
        .withColumn("rate", F.col("pole_wins") / F.col("pole_races"))
    )


def season_summary(raw_races: DataFrame, results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Per season: races, entries, drivers, teams and distinct timed laps.

    Lap keys are made distinct and counted per race before meeting the
    calendar; results are reduced to distinct entries per race the same way.
    """
    calendar = race_calendar(raw_races).where(F.col("race_year").isNotNull())
    years = calendar.select("race_id", "race_year")
    race_counts = calendar.groupBy("race_year").agg(F.count(F.lit(1)).alias("races"))
    entry_stats = (
        results.select("result_id", "race_id", "driver_id", "constructor_id")
        .join(years, "race_id", "inner")
        .groupBy("race_year")
        .agg(
            F.count_distinct("result_id").alias("entries"),
            F.count_distinct("driver_id").alias("drivers"),
            F.count_distinct("constructor_id").alias("teams"),
        )
    )
    laps_per_race = (
        lap_times.select("race_id", "driver_id", "lap").distinct().groupBy("race_id").count()
    )
    lap_stats = (
        laps_per_race.join(years, "race_id", "inner")
        .groupBy("race_year")
        .agg(F.sum("count").alias("laps"))
    )
    zero = F.lit(0).cast("long")
    return (
        race_counts.join(entry_stats, "race_year", "left")
        .join(lap_stats, "race_year", "left")
        .select(
            "race_year", "races",
            *[F.coalesce(c, zero).alias(c) for c in ("entries", "drivers", "teams", "laps")],
        )
    )


def circuit_race_counts(circuits: DataFrame, raw_races: DataFrame) -> DataFrame:
    """Every listed circuit with its race count and first and last season."""
    per_circuit = (
        race_calendar(raw_races)
        .where(F.col("circuit_id").isNotNull())
        .groupBy("circuit_id")
        .agg(
            F.count(F.lit(1)).alias("races"),
            F.min("race_year").alias("first_year"),
            F.max("race_year").alias("last_year"),
        )
    )
    return (
        circuits.select("circuit_id")
        .join(per_circuit, "circuit_id", "left")
        .select(
            "circuit_id", F.coalesce("races", F.lit(0).cast("long")).alias("races"),
            "first_year", "last_year",
        )
    )


def races_per_country(circuits: DataFrame, raw_races: DataFrame) -> DataFrame:
    """Per country text of circuits: circuits and races held at them."""
    per_circuit = (
        race_calendar(raw_races)
        .where(F.col("circuit_id").isNotNull())
        .groupBy("circuit_id")
        .agg(F.count(F.lit(1)).alias("races"))
    )
    return (
        circuits.select("circuit_id", "country")
        .join(per_circuit, "circuit_id", "left")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("circuits"),
            F.coalesce(F.sum("races"), F.lit(0).cast("long")).alias("races"),
        )
    )


def _entries(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables.from_parquet(spark, source_dir)
    return entries(t.processed("results"), race_calendar(t.raw("races")))


def constructor_reliability_by_status(
    raw_results: DataFrame, calendar: DataFrame, status: DataFrame
) -> DataFrame:
    """Per season, team and status code: unclassified entries and their share of all entries.

    Works on raw results, as the processed ones have no status. Codes missing
    from ``status`` have no text.
    """
    once = raw_results.dropDuplicates(["resultId"]).select(
        F.col("raceId").alias("race_id"),
        F.col("constructorId").alias("constructor_id"),
        F.col("statusId").cast("long").alias("status_id"),
        "position",
    )
    counts = once.join(calendar, "race_id").groupBy("race_year", "constructor_id", "status_id").agg(
        F.count("*").alias("entries"), F.count_if(F.col("position").isNull()).alias("retirements")
    )
    season = Window.partitionBy("race_year", "constructor_id")
    shares = counts.withColumn("share", F.col("retirements") / F.sum("entries").over(season))
    texts = status.select(F.col("statusId").alias("status_id"), "status")
    return shares.where("retirements > 0").join(texts, "status_id", "left").select(
        "race_year", "constructor_id", "status_id", "status", "retirements", "share"
    )


def constructor_reliability_by_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each team's cars weren't classified, per season."""
    t = Tables.from_parquet(spark, source_dir)
    status = spark.read.parquet(f"{source_dir}/status.parquet")
    return constructor_reliability_by_status(t.raw("results"), race_calendar(t.raw("races")), status)


# Reference query for constructor_reliability_by_status.
CONSTRUCTOR_RELIABILITY_SQL = f"""
WITH e AS (
  SELECT races.year AS race_year, constructorId AS constructor_id, statusId AS status_id, position
  FROM {ENTRIES} r JOIN races ON r.raceId = races.raceId),
n AS (SELECT race_year, constructor_id, count(*) AS entries FROM e GROUP BY ALL)
SELECT e.race_year, e.constructor_id, e.status_id, any_value(s.status) AS status,
       count(*) AS retirements, count(*) / any_value(n.entries) AS share
FROM e JOIN n ON e.race_year IS NOT DISTINCT FROM n.race_year
            AND e.constructor_id IS NOT DISTINCT FROM n.constructor_id
LEFT JOIN status s ON s.statusId = e.status_id
WHERE e.position IS NULL GROUP BY 1, 2, 3
"""


def grid_vs_finish_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places gained from grid to finish per driver and season."""
    t = Tables.from_parquet(spark, source_dir)
    starts = t.processed("results").where("position is not null and grid > 0")
    return grid_vs_finish(entries(starts, race_calendar(t.raw("races"))))


def dnf_rate_by_constructor_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unclassified share of each team's entries per season."""
    return dnf_rate_by_constructor(_entries(spark, source_dir))


def pole_conversion_by_circuit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often pole turns into a win, per circuit."""
    return pole_conversion_by_circuit(_entries(spark, source_dir))


def season_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Races, entries, drivers, teams and laps per season."""
    t = Tables.from_parquet(spark, source_dir)
    return season_summary(t.raw("races"), t.processed("results"), t.processed("lap_times"))


def circuit_race_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Races and seasons per listed circuit."""
    t = Tables.from_parquet(spark, source_dir)
    return circuit_race_counts(t.processed("circuits"), t.raw("races"))


def races_per_country_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Races and venues per country."""
    t = Tables.from_parquet(spark, source_dir)
    return races_per_country(t.processed("circuits"), t.raw("races"))


_E = f"(SELECT e.*, races.year AS race_year, races.circuitId AS circuit_id " \
     f"FROM {ENTRIES} e JOIN races ON e.raceId = races.raceId)"

# Reference query for grid_vs_finish.
GRID_VS_FINISH_SQL = f"""
SELECT race_year, driverId AS driver_id, count(*) AS starts,
       avg((grid - position)::DOUBLE) AS avg_gain
FROM {_E} WHERE position IS NOT NULL AND grid > 0 GROUP BY 1, 2
"""

# Reference query for dnf_rate_by_constructor.
DNF_RATE_BY_CONSTRUCTOR_SQL = f"""
SELECT race_year, constructorId AS constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE position IS NULL) AS not_classified,
       count(*) FILTER (WHERE position IS NULL) / count(*) AS rate
FROM {_E} GROUP BY 1, 2
"""

# Reference query for pole_conversion_by_circuit.
POLE_CONVERSION_BY_CIRCUIT_SQL = f"""
WITH r AS (
  SELECT raceId, circuit_id, bool_or(grid = 1 AND position = 1) AS won
  FROM {_E} WHERE circuit_id IS NOT NULL GROUP BY 1, 2 HAVING bool_or(grid = 1))
SELECT circuit_id, count(*) AS pole_races, count(*) FILTER (WHERE won) AS pole_wins,
       count(*) FILTER (WHERE won) / count(*) AS rate
FROM r GROUP BY 1
"""

# Reference query for season_summary.
SEASON_SUMMARY_SQL = """
WITH y AS (SELECT year, count(*) AS races FROM races WHERE year IS NOT NULL GROUP BY 1),
e AS (SELECT r.year, count(DISTINCT s.resultId) AS entries,
             count(DISTINCT s.driverId) AS drivers, count(DISTINCT s.constructorId) AS teams
      FROM results s JOIN races r ON s.raceId = r.raceId GROUP BY 1),
l AS (SELECT r.year, count(*) AS laps
      FROM (SELECT DISTINCT raceId, driverId, lap FROM lap_times) k
      JOIN races r ON k.raceId = r.raceId GROUP BY 1)
SELECT y.year AS race_year, y.races, coalesce(e.entries, 0) AS entries,
       coalesce(e.drivers, 0) AS drivers, coalesce(e.teams, 0) AS teams,
       coalesce(l.laps, 0) AS laps
FROM y LEFT JOIN e ON y.year = e.year LEFT JOIN l ON y.year = l.year
"""

# Reference query for circuit_race_counts.
CIRCUIT_RACE_COUNTS_SQL = """
SELECT c.circuitId AS circuit_id, count(r.raceId) AS races, min(r.year) AS first_year,
       max(r.year) AS last_year
FROM circuits c LEFT JOIN races r ON r.circuitId = c.circuitId GROUP BY 1
"""

# Reference query for races_per_country.
RACES_PER_COUNTRY_SQL = """
SELECT c.country, count(*) AS circuits,
       coalesce(sum((SELECT count(*) FROM races r WHERE r.circuitId = c.circuitId)), 0) AS races
FROM circuits c GROUP BY 1
"""
