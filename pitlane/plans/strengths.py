"""One strength per driver over all seasons, with the car's part taken out.

Every driver has a strength, and so has every car (a team in one season). An
entry's force is the product of both, and an entry of force A finishes ahead of
one of force B with chance A / (A + B). All strengths are fitted at once, so the
order of the races doesn't matter, and drivers of different teams and eras compare
through the team-mates and rivals that they share.

In logarithms this is a logistic regression without intercept on the difference of two
entries, which Spark ML fits over all partitions. How often one entry beat another is
counted first; the fit then reads one row for each two entrants of a season,
however many races they met in.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitlane.plans.ingest import Tables
from pitlane.plans.standings import entries, race_calendar
from pitlane.session import new_work_dir
from pitlane.sources.readers import read_parquet
from pitlane.sources.sinks import write_parquet


def race_entries(entries_df: DataFrame) -> DataFrame:
    """The best entry of each driver in each race: (race_id, driver_id, position_order, car)."""
    best = F.min(F.struct("position_order", "result_id", "race_year", "constructor_id")).alias("best")
    return (
        entries_df.where(F.col("driver_id").isNotNull() & F.col("position_order").isNotNull())
        .groupBy("race_id", "driver_id")
        .agg(best)
        .select(
            "race_id", "driver_id", "best.position_order",
            F.concat_ws(" ", "best.race_year", "best.constructor_id").alias("car"),
        )
    )


def meetings(numbered: DataFrame) -> DataFrame:
    """How often each entrant finished ahead of (label 1) or behind (0) each other one.

    ``numbered`` has (race_id, position_order, driver, car), the last two as numbers.
    A race has one entry per driver, so the join stays within one starting grid.
    """
    def side(name: str) -> DataFrame:
        return numbered.select(
            "race_id", *(F.col(c).alias(f"{name}_{c}") for c in ("position_order", "driver", "car"))
        )

    met = side("a").join(side("b"), "race_id").where(
        (F.col("a_driver") < F.col("b_driver")) & (F.col("a_position_order") != F.col("b_position_order"))
    )
    ahead = (F.col("a_position_order") < F.col("b_position_order")).cast("double")
    return met.groupBy("a_driver", "a_car", "b_driver", "b_car", ahead.alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("times")
    )


def as_vectors(met: DataFrame, size: int, scale: float) -> DataFrame:
    """(label, times, features) of each of the ``meetings``: the first entrant less the second, times ``scale``.

    Spark has no function that makes sparse vectors from columns. Stored as the fields that
    they consist of, they are read back as vectors, and no row passes through Python.
    """
    one = F.lit(float(scale))
    car_first = F.when(F.col("a_car") < F.col("b_car"), one).otherwise(-one)
    same_car = F.col("a_car") == F.col("b_car")
    fields = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(size).alias("size"),
        F.when(same_car, F.array("a_driver", "b_driver")).otherwise(
            F.array("a_driver", "b_driver", F.least("a_car", "b_car"), F.greatest("a_car", "b_car"))
        ).alias("indices"),
        F.when(same_car, F.array(one, -one)).otherwise(F.array(one, -one, car_first, -car_first)).alias("values"),
    )
    path = f"{new_work_dir(met.sparkSession, 'meetings')}/differences"
    write_parquet(met.select("label", "times", fields.alias("features")), path)
    schema = StructType().add("label", "double").add("times", "double").add("features", VectorUDT())
    return read_parquet(met.sparkSession, path, schema)


def driver_strengths(entries_df: DataFrame) -> DataFrame:
    """(driver_id, races, strength) for every driver with an entry.

    The strengths maximise the log-likelihood of all finishing orders, less half the sum of
    squares of all log strengths. That keeps drivers who always win or lose finite, and
    drivers average 1 (in logarithms, 0). Drivers who never met anyone have strength 1.
    One number for each driver and car passes through Spark's driver.
    """
    spark = entries_df.sparkSession
    races = entries_df.where(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.countDistinct("race_id").alias("races")
    )
    ran = race_entries(entries_df).withColumn("driver_name", F.col("driver_id").cast("string")).checkpoint()
    indexer = StringIndexer(inputCols=["driver_name", "car"], outputCols=["driver_no", "car_no"]).fit(ran)
    drivers, cars = indexer.labelsArray
    met = meetings(indexer.transform(ran).select(
        "race_id", "position_order",
        F.col("driver_no").cast("int").alias("driver"),
        (F.col("car_no") + len(drivers)).cast("int").alias("car"),
    )).checkpoint()
    total = met.agg(F.sum("times")).first()[0]
    if total is None:
        return races.select("driver_id", "races", F.lit(1.0).alias("strength"))

    # The fit divides the likelihood by the number of meetings. Scaled so, the penalty keeps
    # the weight 1, and the fit doesn't stop early where only the penalty decides.
    # It runs until nothing improves, which Spark logs as a failed line search.
    scale = math.sqrt(total)
    differences = as_vectors(met, len(drivers) + len(cars), scale)
    fit = LogisticRegression(
        weightCol="times", regParam=1.0, fitIntercept=False, standardization=False,
        family="binomial", tol=1e-15, maxIter=10_000,
    ).fit(differences)
    logs = fit.coefficients.toArray()[:len(drivers)] * scale
    strengths = spark.createDataFrame(
        [(name, math.exp(log)) for name, log in zip(drivers, logs.tolist())], "name string, strength double"
    )
    return races.join(strengths, F.col("driver_id").cast("string") == F.col("name"), "left").select(
        "driver_id", "races", F.coalesce("strength", F.lit(1.0)).alias("strength")
    )


def driver_strengths_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strength of every driver over all seasons, whatever car they drove."""
    t = Tables.from_parquet(spark, source_dir)
    return driver_strengths(entries(t.processed("results"), race_calendar(t.raw("races"))))
