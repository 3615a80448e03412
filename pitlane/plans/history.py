"""Keeping the past states of a table that arrives as complete deliveries."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.sources.versions import read_current, replace_current

VALIDITY = ("valid_from", "valid_to")


def with_delivery(history: DataFrame, rows: DataFrame, number: int) -> DataFrame:
    """``history`` after delivery ``number``, which holds ``rows``.

    The history has the columns of a delivery, and the first and last delivery that held
    each row without a break; ``valid_to`` is null while the newest one holds it. Equal rows
    of a delivery count once, and nulls are equal. What the history already says about
    this delivery is replaced, so taking it in again changes nothing.
    """
    before = history.where(F.col("valid_from") < number)
    open_before = F.coalesce("valid_to", F.lit(number)) >= number - 1
    merged = (
        before.where(open_before)
        .select(*rows.columns, "valid_from", F.lit(False).alias("delivered"))
        .unionByName(
            rows.select("*", F.lit(None).cast("int").alias("valid_from"), F.lit(True).alias("delivered"))
        )
        .groupBy(*rows.columns)
        .agg(F.min("valid_from").alias("valid_from"), F.bool_or("delivered").alias("delivered"))
    )
    current = merged.select(
        *rows.columns,
        F.coalesce("valid_from", F.lit(number)).alias("valid_from"),
        F.when(~F.col("delivered"), number - 1).alias("valid_to"),
    )
    return before.where(~open_before).select(current.columns).unionByName(current)


def state_at(history: DataFrame, number: int) -> DataFrame:
    """The rows of delivery ``number``."""
    valid = (F.col("valid_from") <= number) & (F.coalesce("valid_to", F.lit(number)) >= number)
    return history.where(valid).drop(*VALIDITY)


def take_delivery(spark: SparkSession, root: str, rows: DataFrame, number: int) -> DataFrame:
    """Add a delivery to the history stored under ``root`` and return the whole history.

    Deliveries are numbered 1, 2, 3 and so on. Only the newest may be taken in again.
    """
    try:
        history = read_current(spark, root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        history = rows.limit(0).select("*", *(F.lit(None).cast("int").alias(name) for name in VALIDITY))
    newest = history.agg(F.max(F.greatest("valid_from", F.col("valid_to") + 1))).first()[0] or 0
    if number < newest:
        raise ValueError(f"delivery {number} comes after delivery {newest}")
    return replace_current(with_delivery(history, rows, number), root)
