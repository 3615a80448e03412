"""Exact medians without holding a group's values in memory.

Values are first counted per (group, value) with a partial aggregation, so a
group shrinks to its distinct values. A running count over those, ordered by
value, finds the middle position(s): the median is the value at position
(n + 1) div 2 averaged with the value at n div 2 + 1, which is the middle
value for an odd count and the mean of the two middle values for an even one.
All steps after the first shuffle reuse its partitioning by group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    name: str = "median",
    count: str | None = None,
) -> DataFrame:
    """One row per group: the exact median of ``value``, and its rows if ``count`` names a column.

    NULL values are ignored for the median, which is NULL for a group without
    others. Only ``count`` includes them.
    """
    groups = list(groups)
    counted = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_k"))
    ordered = Window.partitionBy(*groups).orderBy(F.asc_nulls_last(value))
    with_positions = counted.select(
        *groups, value, "_k",
        F.sum("_k").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("_upto"),
        F.sum(F.when(F.col(value).isNotNull(), F.col("_k"))).over(Window.partitionBy(*groups))
        .alias("_n"),
    )
    low = F.floor((F.col("_n") + 1) / 2)
    high = F.floor(F.col("_n") / 2) + 1
    medians = with_positions.groupBy(*groups).agg(
        F.min(F.when(F.col("_upto") >= low, F.col(value))).alias("_low"),
        F.min(F.when(F.col("_upto") >= high, F.col(value))).alias("_high"),
        F.sum("_k").alias("_rows"),
    )
    return medians.select(
        *groups,
        ((F.col("_low").cast("double") + F.col("_high")) / 2).alias(name),
        *([F.col("_rows").alias(count)] if count else []),
    )
