"""Drivers over time: the teams that they drove for, and ratings race by race."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.plans.ingest import Tables
from pitlane.plans.sql_snippets import ENTRIES
from pitlane.plans.standings import entries, race_calendar

FIRST_RATING = 1500.0
# The most that a rating can change in one race.
MOST_GAINED = 32.0
BATCH_ROWS = 10_000


def driver_team_history(entries_df: DataFrame) -> DataFrame:
    """Each driver's spells with one team after another.

    Entries are ordered by the race's date text, race id and result id. They are
    first reduced to spells within one year, and only those few rows are then put
    in order over a whole career.
    """
    year = F.coalesce(F.substring("race_date_text", 1, 4), F.lit(""))
    place = F.struct("race_date_text", "race_id", "result_id", "race_year")
    rows = entries_df.select(
        "driver_id", "constructor_id", year.alias("year"), place.alias("first"), place.alias("last"),
        F.lit(1).cast("long").alias("entries"), F.col("points").cast("double").alias("points"),
    )
    within_years = _spells(rows, ["driver_id", "year"], ["first"], "part")
    careers = _spells(within_years, ["driver_id"], ["year", "part"], "spell")
    return careers.select(
        "driver_id", F.col("spell").cast("int").alias("spell"), "constructor_id",
        F.col("first.race_id").alias("first_race_id"), F.col("last.race_id").alias("last_race_id"),
        F.col("first.race_year").alias("first_year"), F.col("last.race_year").alias("last_year"),
        "entries", "points",
    )


def _spells(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Neighbouring rows of a group with the same team as one row, numbered from 1."""
    ordered = Window.partitionBy(*group).orderBy(*order)
    changed = (~F.col("constructor_id").eqNullSafe(F.lag("constructor_id").over(ordered))).cast("int")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("changed", changed)
        .withColumn(name, F.sum("changed").over(so_far))
        .groupBy(*group, name, "constructor_id")
        .agg(
            F.min("first").alias("first"), F.max("last").alias("last"),
            F.sum("entries").alias("entries"), F.sum("points").alias("points"),
        )
    )


def ratings_after(ratings: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Elo ratings of a race's drivers after it, each compared with all others."""
    if len(ratings) < 2:
        return ratings
    expected = 1 / (1 + 10 ** ((ratings - ratings[:, None]) / 400))
    scored = (places[:, None] < places) + 0.5 * (places[:, None] == places)
    return ratings + MOST_GAINED / (len(ratings) - 1) * (scored - expected).sum(axis=1)


def _rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["race_year", "race_id", "driver_id", "rating"]
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    rated: list[tuple] = []
    for year, season in groupby(rows, key=itemgetter(0)):
        ratings: dict[int, float] = {}
        for race, entrants in groupby(season, key=itemgetter(1)):
            drivers, places = zip(*(row[2:] for row in entrants))
            before = np.array([ratings.get(driver, FIRST_RATING) for driver in drivers])
            ratings.update(zip(drivers, ratings_after(before, np.array(places)).tolist()))
            rated += [(year, race, driver, ratings[driver]) for driver in drivers]
            if len(rated) >= BATCH_ROWS:
                yield _rated_batch(rated, names)
                rated = []
    if rated:
        yield _rated_batch(rated, names)


def _rated_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = (pa.int32(), pa.int64(), pa.int64(), pa.float64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def season_driver_ratings(entries_df: DataFrame) -> DataFrame:
    """Each driver's rating after each race, starting from 1500 every season.

    A driver's place is the smallest one in the race. Every race needs the ratings
    before it, so a season is one ordered stream in one task; the task holds the
    ratings of the season's drivers and one race at a time.
    """
    places = entries_df.groupBy("race_year", "race_date_text", "race_id", "driver_id").agg(
        F.min("position_order").alias("place")
    )
    in_order = places.repartition("race_year").sortWithinPartitions(
        "race_year", "race_date_text", "race_id", "driver_id"
    )
    return in_order.select("race_year", "race_id", "driver_id", "place").mapInArrow(
        _rate, "race_year int, race_id long, driver_id long, rating double"
    )


def _entries(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables.from_parquet(spark, source_dir)
    return entries(t.processed("results"), race_calendar(t.raw("races")))


def driver_team_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each driver's career as spells with one team after another."""
    return driver_team_history(_entries(spark, source_dir))


def season_driver_ratings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skill ratings of drivers after every race of a season."""
    return season_driver_ratings(_entries(spark, source_dir))


# Reference query for driver_team_history.
DRIVER_TEAM_HISTORY_SQL = f"""
WITH e AS (SELECT s.*, r.date, r.year FROM {ENTRIES} s JOIN races r ON s.raceId = r.raceId),
c AS (SELECT *, constructorId IS DISTINCT FROM lag(constructorId) OVER w AS changed FROM e
      WINDOW w AS (PARTITION BY driverId ORDER BY date NULLS FIRST, raceId, resultId)),
n AS (SELECT *, sum(changed::INT) OVER w AS spell, row_number() OVER w AS i FROM c
      WINDOW w AS (PARTITION BY driverId ORDER BY date NULLS FIRST, raceId, resultId
                   ROWS UNBOUNDED PRECEDING))
SELECT driverId AS driver_id, spell::INT AS spell, min(constructorId) AS constructor_id,
       arg_min(raceId, i) AS first_race_id, arg_max(raceId, i) AS last_race_id,
       arg_min(year, i) AS first_year, arg_max(year, i) AS last_year,
       count(*) AS entries, sum(points::DOUBLE) AS points
FROM n GROUP BY 1, 2
"""
