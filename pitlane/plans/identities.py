"""Drivers entered under several ids: finding mistyped names, and merging ids that are one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.expressions import name_key
from pitlane.plans.ingest import Tables
from pitlane.session import new_work_dir
from pitlane.sources.readers import read_parquet
from pitlane.sources.sinks import write_parquet

REFERRING = ("results", "qualifying", "pit_stops", "lap_times")


def _shortened(text: Column) -> Column:
    """Hashes of a text and of all texts made by leaving out one of its characters."""
    places = F.sequence(F.lit(1), F.char_length(text))
    without = F.transform(
        places,
        lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))),
    )
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.when(F.char_length(text) > 0, without).otherwise(F.array().cast("array<long>"))))


def _swapped(a: Column, b: Column) -> Column:
    """Whether two different texts of equal length differ by two neighbouring characters changing places."""
    places = F.sequence(F.lit(1), F.char_length(a))
    differ = F.filter(places, lambda i: F.substring(a, i, F.lit(1)) != F.substring(b, i, F.lit(1)))
    i, j = F.get(differ, 0), F.get(differ, 1)
    crossed = (F.substring(a, i, F.lit(1)) == F.substring(b, j, F.lit(1))) & (
        F.substring(a, j, F.lit(1)) == F.substring(b, i, F.lit(1))
    )
    return (F.char_length(a) == F.char_length(b)) & (F.size(differ) == 2) & (j == i + 1) & crossed


def similar_names(names: DataFrame, id_col: str = "driver_id", name_col: str = "name") -> DataFrame:
    """(driver_a, driver_b, errors) for ids whose names are equal (0) or one typing error apart (1).

    An error is one character added, missing or replaced, or two neighbours swapped. Names so close
    become equal when at most one character is left out of each, so only names that share such
    a shortened form are compared. That is done once per different name, however many ids have it.
    Rows without an id or name are left out.
    """
    held = names.select(F.col(id_col).alias("id"), F.col(name_col).alias("name")).dropna().distinct()
    forms = held.select("name").distinct().select("name", F.explode(_shortened(F.col("name"))).alias("form"))
    near = (
        forms.join(forms.withColumnRenamed("name", "other"), "form")
        .where("name < other")
        .select("name", "other")
        .distinct()
        .where((F.levenshtein("name", "other") == 1) | _swapped(F.col("name"), F.col("other")))
    )
    other = held.select(F.col("id").alias("other_id"), F.col("name").alias("other"))
    apart = held.join(near, "name").join(other, "other").select("id", "other_id", F.lit(1).alias("errors"))
    equal = held.join(other, held["name"] == other["other"]).where("id < other_id").select(
        "id", "other_id", F.lit(0).alias("errors")
    )
    return (
        equal.unionByName(apart.where("id <> other_id"))
        .groupBy(F.least("id", "other_id").alias("driver_a"), F.greatest("id", "other_id").alias("driver_b"))
        .agg(F.min("errors").alias("errors"))
    )


def similar_driver_names(drivers: DataFrame) -> DataFrame:
    """``similar_names`` of raw drivers, ignoring letter case, outer white space and how accents are stored."""
    return similar_names(drivers.select(F.col("driverId").alias("driver_id"), full_name_key(drivers).alias("name")))


def full_name_key(drivers: DataFrame) -> Column:
    """Forename and surname of raw drivers in a form that compares well; null if either is missing."""
    return F.replace(name_key(drivers["name.forename"], drivers["name.surname"]), F.lit("\0"), F.lit(" "))


def replaced_ids(drivers: DataFrame) -> DataFrame:
    """(driver_id, kept_id) for each raw driver whose name and birth date an entry with a smaller id has.

    Names are compared as in ``duplicate_driver_candidates``; drivers without a full name or birth date stay.
    """
    keyed = drivers.select(
        F.col("driverId").alias("driver_id"), name_key("name.forename", "name.surname").alias("key"), "dob"
    ).where("key is not null and dob is not null")
    people = keyed.groupBy("key", "dob").agg(F.min("driver_id").alias("kept_id"))
    return keyed.join(people, ["key", "dob"]).where("driver_id > kept_id").select("driver_id", "kept_id").distinct()


def merge_duplicate_drivers(drivers: DataFrame, referring: dict[str, DataFrame], root: str) -> DataFrame:
    """Write raw drivers without replaced ids, and the ``referring`` tables with the kept ones, under ``root``.

    Returns (driver_id, kept_id, and per table the number of rows changed). Merging the written
    tables again replaces nothing.
    """
    spark = drivers.sparkSession
    root = root.rstrip("/")
    write_parquet(replaced_ids(drivers), f"{root}/replaced_ids")
    report = replaced = read_parquet(spark, f"{root}/replaced_ids", "driver_id long, kept_id long")
    known = replaced.withColumnRenamed("driver_id", "driverId")
    write_parquet(drivers.join(known, "driverId", "left_anti"), f"{root}/drivers.parquet")
    for name, table in referring.items():
        kept = F.coalesce("kept_id", "driverId").alias("driverId")
        columns = [kept if column == "driverId" else column for column in table.columns]
        write_parquet(table.join(known, "driverId", "left").select(*columns), f"{root}/{name}.parquet")
        rows = table.groupBy(F.col("driverId").alias("driver_id")).agg(F.count(F.lit(1)).alias(f"{name}_rows"))
        report = report.join(rows, "driver_id", "left")
    return report.na.fill(0, [f"{name}_rows" for name in referring])


def merge_duplicate_drivers_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """One id for each person of ``source_dir``; the tables are written to ``root`` or a new folder."""
    t = Tables.from_parquet(spark, source_dir)
    root = root or new_work_dir(spark, "merged-drivers")
    return merge_duplicate_drivers(t.raw("drivers"), {name: t.raw(name) for name in REFERRING}, root)
