"""Row counts and column profiles, computed as one distributed aggregation.

``describe_columns`` is a typed counterpart of ``DataFrame.describe()``: one
pass over the table computes every statistic of every column with partial
aggregation in each task, and the one-row result is turned into one row per
column inside Spark, so nothing goes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from pitlane.operators.joins import cross_join

# Text that reads as a plain decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT_REGEX = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

PROFILE_COLUMNS = (
    "table_name string, column_name string, non_null bigint, mean double, "
    "stddev double, min_value string, max_value string"
)


def _column_stats(df: DataFrame, name: str):
    column = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, NumericType):
        number = column.cast("double")
        low, high = F.min(column).cast("string"), F.max(column).cast("string")
    elif isinstance(dtype, StringType):
        number = F.when(column.rlike(DECIMAL_TEXT_REGEX), column.try_cast("double"))
        low, high = F.min(column), F.max(column)
    elif isinstance(dtype, (DateType, TimestampType, TimestampNTZType, BooleanType)):
        number = F.lit(None).cast("double")
        low, high = F.min(column).cast("string"), F.max(column).cast("string")
    else:
        number = F.lit(None).cast("double")
        low = high = F.lit(None).cast("string")
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(column).alias("non_null"),
        F.avg(number).alias("mean"),
        F.stddev_samp(number).alias("stddev"),
        low.alias("min_value"),
        high.alias("max_value"),
    )


def describe_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: non-null count, mean, sample standard deviation, min, max.

    Mean and standard deviation cover numeric columns and, for text columns,
    the values whose whole text is a decimal number. The standard deviation is
    NULL below two values. Min and max are returned as text: numbers compared
    by value, text by code point. All statistics but the count are NULL for a
    column of NULLs.
    """
    stats = [_column_stats(df, name) for name in df.columns]
    one_row = df.agg(F.array(*stats).alias("profile"))
    return one_row.select(F.inline("profile")).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("non_null").cast("long").alias("non_null"),
        "mean",
        "stddev",
        "min_value",
        "max_value",
    )


def cross_join_cardinality(
    left: DataFrame, right: DataFrame, left_name: str = "left", right_name: str = "right"
) -> DataFrame:
    """Compare a cross join's row count with the product of its input counts.

    One row: ``pair_rows`` counted from the actual cross join, the two input
    counts ``{left_name}_rows`` and ``{right_name}_rows``, and their
    ``product``. The pairs carry no columns, so only the count is computed.
    """
    left_rows = left.agg(F.count(F.lit(1)).alias(f"{left_name}_rows"))
    right_rows = right.agg(F.count(F.lit(1)).alias(f"{right_name}_rows"))
    pairs = cross_join(
        left.select(F.lit(0).alias("_left")), right.select(F.lit(0).alias("_right"))
    ).agg(F.count(F.lit(1)).alias("pair_rows"))
    return (
        pairs.crossJoin(left_rows)
        .crossJoin(right_rows)
        .withColumn("product", F.col(f"{left_name}_rows") * F.col(f"{right_name}_rows"))
    )
