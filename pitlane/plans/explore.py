"""Ad-hoc filters, the join family and table profiles over circuits and races.

The join examples share one pair of filtered inputs, chosen so that every
join type gives a different answer: circuits with an id below 70 and the
races of 2021. Clashing column names (``name`` and the audit stamps) get a
``circuits_`` or ``races_`` prefix. Both filters reach the Parquet scans as
pushed filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators.joins import cross_join, join_on_key
from pitlane.operators.profiling import cross_join_cardinality, describe_columns
from pitlane.operators.transforms import sort_ascending
from pitlane.plans.ingest import Tables
from pitlane.plans.sql_snippets import RACE_TS

VENUE_RACE_COLUMNS = ("circuits_name", "location", "country", "race_id", "round")


def circuits_below_id(circuits: DataFrame, bound: int = 70) -> DataFrame:
    """Processed circuits whose id is strictly below ``bound``."""
    return circuits.where(F.col("circuit_id") < bound)


def races_in_season(races: DataFrame, season: int = 2021) -> DataFrame:
    """Processed races of one season; NULL seasons never match."""
    return races.where(F.col("race_year") == season)


def early_season_races(races: DataFrame, season: int = 2021, round_below: int = 5) -> DataFrame:
    """Races of one season held before round ``round_below``."""
    return races.where((F.col("race_year") == season) & (F.col("round") < round_below))


def circuit_races(circuits: DataFrame, races: DataFrame, how: str) -> DataFrame:
    """Circuits joined to races on circuit_id with join type ``how``.

    Returns circuits_name, location, country, race_id and round.
    """
    joined = join_on_key(circuits, races, "circuit_id", how, "circuits_", "races_")
    return joined.select(*VENUE_RACE_COLUMNS)


def circuits_with_races(circuits: DataFrame, races: DataFrame) -> DataFrame:
    """Circuits that held at least one of the races, each once (semi join)."""
    return join_on_key(circuits, races, "circuit_id", "left_semi").select(
        F.col("name").alias("circuits_name"), "location", "country"
    )


def races_without_circuit(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Races whose circuit is not among the circuits (anti join); NULL ids qualify."""
    kept = join_on_key(races, circuits, "circuit_id", "left_anti").select(*races.columns)
    return kept.withColumnRenamed("name", "races_name")


def _pair_sides(races: DataFrame, circuits: DataFrame) -> tuple[DataFrame, DataFrame]:
    race_side = races.select(
        "race_id", "race_year", "round",
        F.col("circuit_id").alias("races_circuit_id"),
        F.col("name").alias("races_name"), "race_timestamp",
    )
    circuit_side = circuits.select(
        "circuit_id", "circuit_ref", F.col("name").alias("circuits_name"), "location",
        "country", "latitude", "longitude", "altitude",
    )
    return race_side, circuit_side


def race_circuit_pairs(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Every race paired with every circuit, audit columns left out."""
    return cross_join(*_pair_sides(races, circuits))


def pair_cardinality(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """The cross join's row count next to the product of the input counts."""
    race_side, circuit_side = _pair_sides(races, circuits)
    return cross_join_cardinality(race_side, circuit_side, "race", "circuit").select(
        "pair_rows", "race_rows", "circuit_rows", "product"
    )


def _filtered(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables.from_parquet(spark, source_dir)
    return circuits_below_id(t.processed("circuits")), races_in_season(t.processed("races"))


def circuit_races_inner_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inner join of all circuits with all races."""
    t = Tables.from_parquet(spark, source_dir)
    return circuit_races(t.processed("circuits"), t.processed("races"), "inner")


def circuit_races_left_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filtered circuits with their 2021 races, keeping circuits without any."""
    circuits, races = _filtered(spark, source_dir)
    return sort_ascending(circuit_races(circuits, races, "left"), "race_id", "round")


def circuit_races_right_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """2021 races with their filtered circuit, keeping races without one."""
    circuits, races = _filtered(spark, source_dir)
    return sort_ascending(circuit_races(circuits, races, "right"), "race_id", "round")


def circuit_races_full_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full outer join of filtered circuits and 2021 races."""
    circuits, races = _filtered(spark, source_dir)
    return sort_ascending(circuit_races(circuits, races, "full"), "race_id", "round")


def circuits_with_races_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filtered circuits that held a 2021 race."""
    circuits, races = _filtered(spark, source_dir)
    return circuits_with_races(circuits, races)


def races_without_circuit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """2021 races whose circuit is not among the filtered circuits."""
    circuits, races = _filtered(spark, source_dir)
    return races_without_circuit(races, circuits)


def race_circuit_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every 2021 race paired with every filtered circuit."""
    circuits, races = _filtered(spark, source_dir)
    return race_circuit_pairs(races, circuits)


def cross_join_cardinality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of the race and circuit pairs against the product of the counts."""
    circuits, races = _filtered(spark, source_dir)
    return pair_cardinality(races, circuits)


def circuits_below_id_job(spark: SparkSession, source_dir: str, bound: int = 70) -> DataFrame:
    """Processed circuits with an id below ``bound``."""
    return circuits_below_id(Tables.from_parquet(spark, source_dir).processed("circuits"), bound)


def races_in_season_job(spark: SparkSession, source_dir: str, season: int = 2021) -> DataFrame:
    """Processed races of one season."""
    return races_in_season(Tables.from_parquet(spark, source_dir).processed("races"), season)


def early_season_races_job(
    spark: SparkSession, source_dir: str, season: int = 2021, round_below: int = 5
) -> DataFrame:
    """Processed races of one season before a round."""
    races = Tables.from_parquet(spark, source_dir).processed("races")
    return early_season_races(races, season, round_below)


def preview_rows_job(
    spark: SparkSession, source_dir: str, n: int = 5, table: str = "races"
) -> DataFrame:
    """Up to ``n`` rows of a processed table (races by default); which ones is not defined."""
    return Tables.from_parquet(spark, source_dir).processed(table).limit(n)


def describe_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profiles of the raw circuits and races tables."""
    t = Tables.from_parquet(spark, source_dir)
    return reduce(
        DataFrame.unionByName,
        [describe_columns(t.raw(name), name) for name in ("circuits", "races")],
    )


# Processed races and circuits without their audit columns.
_RACES = f"""(
  SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
         {RACE_TS} AS race_timestamp
  FROM races
)"""
_CIRCUITS = """(
  SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
         lat AS latitude, lng AS longitude, alt AS altitude
  FROM circuits
)"""

# Reference queries for the filters, without audit columns.
CIRCUITS_BELOW_ID_SQL = f"SELECT * FROM {_CIRCUITS} WHERE circuit_id < 70"
RACES_IN_SEASON_SQL = f"SELECT * FROM {_RACES} WHERE race_year = 2021"
EARLY_SEASON_RACES_SQL = f"{RACES_IN_SEASON_SQL} AND round < 5"

# Reference queries for the anti join and the cross join, without audit columns.
RACES_WITHOUT_CIRCUIT_SQL = f"""
SELECT race_id, race_year, round, circuit_id, name AS races_name, race_timestamp
FROM ({RACES_IN_SEASON_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM ({CIRCUITS_BELOW_ID_SQL}) c WHERE c.circuit_id = r.circuit_id)
"""
RACE_CIRCUIT_PAIRS_SQL = f"""
SELECT race_id, race_year, round, r.circuit_id AS races_circuit_id, r.name AS races_name, race_timestamp,
       c.circuit_id, circuit_ref, c.name AS circuits_name, location, country, latitude, longitude, altitude
FROM ({RACES_IN_SEASON_SQL}) r, ({CIRCUITS_BELOW_ID_SQL}) c
"""

_CIRCUITS_BELOW_70 = "(SELECT * FROM circuits WHERE circuitId < 70)"
_RACES_2021 = "(SELECT * FROM races WHERE year = 2021)"

# Reference query for circuit_races_inner.
CIRCUIT_RACES_INNER_SQL = """
SELECT c.name AS circuits_name, c.location, c.country, r.raceId AS race_id, r.round
FROM circuits c JOIN races r ON c.circuitId = r.circuitId
"""

# Reference queries for the filtered join family.
CIRCUIT_RACES_LEFT_SQL = f"""
SELECT c.name AS circuits_name, c.location, c.country, r.raceId AS race_id, r.round
FROM {_CIRCUITS_BELOW_70} c LEFT JOIN {_RACES_2021} r ON c.circuitId = r.circuitId
"""
CIRCUIT_RACES_RIGHT_SQL = f"""
SELECT c.name AS circuits_name, c.location, c.country, r.raceId AS race_id, r.round
FROM {_CIRCUITS_BELOW_70} c RIGHT JOIN {_RACES_2021} r ON c.circuitId = r.circuitId
"""
CIRCUIT_RACES_FULL_SQL = f"""
SELECT c.name AS circuits_name, c.location, c.country, r.raceId AS race_id, r.round
FROM {_CIRCUITS_BELOW_70} c FULL JOIN {_RACES_2021} r ON c.circuitId = r.circuitId
"""
CIRCUITS_WITH_RACES_SQL = f"""
SELECT c.name AS circuits_name, c.location, c.country FROM {_CIRCUITS_BELOW_70} c
WHERE EXISTS (SELECT 1 FROM {_RACES_2021} r WHERE r.circuitId = c.circuitId)
"""
CROSS_JOIN_CARDINALITY_SQL = f"""
SELECT (SELECT count(*) FROM {_RACES_2021}) * (SELECT count(*) FROM {_CIRCUITS_BELOW_70})
           AS pair_rows,
       (SELECT count(*) FROM {_RACES_2021}) AS race_rows,
       (SELECT count(*) FROM {_CIRCUITS_BELOW_70}) AS circuit_rows,
       (SELECT count(*) FROM {_RACES_2021}) * (SELECT count(*) FROM {_CIRCUITS_BELOW_70})
           AS product
"""
