"""Learned models of race outcomes, trained and scored with Spark ML.

Both models hold out whole races (chosen by a hash of the race id, so the split
is stable across runs) and return predictions for every entry, marked
``train`` or ``test``. Training is distributed: feature assembly is a
projection, the team and circuit encoders index a fixed-size dimension, and
the linear solvers aggregate over partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.plans.ingest import Tables
from pitlane.plans.standings import entries, race_calendar

# One race in this many is held out for evaluation.
HOLDOUT_BUCKETS = 5


def _split(df: DataFrame) -> DataFrame:
    held_out = F.pmod(F.xxhash64("race_id"), F.lit(HOLDOUT_BUCKETS)) == 0
    return df.withColumn("split", F.when(held_out, "test").otherwise("train"))


def _category(column: str) -> list:
    indexed = f"{column}_index"
    return [
        StringIndexer(inputCol=column, outputCol=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCol=indexed, outputCol=f"{column}_onehot", handleInvalid="keep"),
    ]


def finish_position_features(
    results: DataFrame, qualifying: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Entries with grid, qualifying position, team and season as model inputs."""
    qual = qualifying.groupBy("race_id", "driver_id").agg(
        F.min("position").alias("qualifying_position")
    )
    return _split(
        entries(results, calendar)
        .where(F.col("position_order").isNotNull() & F.col("grid").isNotNull())
        .join(qual, ["race_id", "driver_id"], "left")
        .select(
            "result_id", "race_id", "driver_id",
            F.col("position_order").cast("double").alias("label"),
            F.col("grid").cast("double").alias("grid"),
            F.coalesce("qualifying_position", "grid").cast("double").alias("qualifying"),
            F.col("qualifying_position").isNull().cast("double").alias("no_qualifying"),
            F.col("race_year").cast("double").alias("season"),
            F.col("constructor_id").cast("string").alias("team"),
        )
        .where(F.col("season").isNotNull())
    )


def _scored(pipeline: Pipeline, features: DataFrame, label: Column, score: Column) -> DataFrame:
    """Every entry with its score, after fitting to the training races; NULL if there are none."""
    training = features.where(F.col("split") == "train")
    entry = ("result_id", "race_id", "driver_id", "split", label)
    if training.isEmpty():
        nothing = {"prediction": "double", "probabilities": "array<double>"}
        unscored = features.withColumns({name: F.lit(None).cast(kind) for name, kind in nothing.items()})
        return unscored.select(*entry, score)
    scored = pipeline.fit(training).transform(features)
    if "probability" in scored.columns:
        scored = scored.withColumn("probabilities", vector_to_array("probability"))
    return scored.select(*entry, score)


def finish_position_model(features: DataFrame) -> DataFrame:
    """Fit a linear model of finishing order on the training races; score all entries."""
    pipeline = Pipeline(
        stages=[
            *_category("team"),
            VectorAssembler(
                inputCols=["grid", "qualifying", "no_qualifying", "season", "team_onehot"],
                outputCol="features",
            ),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    )
    return _scored(
        pipeline, features,
        F.col("label").cast("int").alias("position_order"),
        F.col("prediction").alias("predicted_order"),
    )


def dnf_features(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Entries with team, season, circuit and grid, labelled 1 when not classified.

    The season enters both as a number and as its decade, since reliability
    changes by era rather than steadily.
    """
    return _split(
        entries(results, calendar)
        .where(F.col("race_year").isNotNull() & F.col("grid").isNotNull())
        .select(
            "result_id", "race_id", "driver_id",
            F.col("position").isNull().cast("double").alias("label"),
            F.col("grid").cast("double").alias("grid"),
            F.col("race_year").cast("double").alias("season"),
            (F.floor(F.col("race_year") / 10) * 10).cast("string").alias("decade"),
            F.col("constructor_id").cast("string").alias("team"),
            F.coalesce(F.col("circuit_id").cast("string"), F.lit("none")).alias("circuit"),
        )
    )


def dnf_risk_model(features: DataFrame) -> DataFrame:
    """Fit a logistic model of not being classified; score every entry's risk."""
    pipeline = Pipeline(
        stages=[
            *_category("team"),
            *_category("circuit"),
            *_category("decade"),
            VectorAssembler(
                inputCols=["grid", "season", "decade_onehot", "team_onehot", "circuit_onehot"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001),
        ]
    )
    return _scored(
        pipeline, features,
        F.col("label").cast("int").alias("not_classified"),
        F.get("probabilities", F.lit(1)).alias("risk"),
    )


def finish_position_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted finishing order for every entry, trained on four races in five."""
    t = Tables.from_parquet(spark, source_dir)
    calendar = race_calendar(t.raw("races"))
    return finish_position_model(
        finish_position_features(t.processed("results"), t.processed("qualifying"), calendar)
    )


def dnf_risk_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted chance of not being classified for every entry."""
    t = Tables.from_parquet(spark, source_dir)
    return dnf_risk_model(dnf_features(t.processed("results"), race_calendar(t.raw("races"))))
