"""Table-shaping operators: conforming columns, audit stamps, ordering.

Where an operation is a single Spark call (``df.select``, ``df.drop``,
``df.where("sql text")``, ``df.limit``) jobs use that call directly; the
helpers here add the semantics those calls do not give on their own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.functions.expressions import load_time


def conform(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Keep, rename and derive columns in one explicit projection.

    ``columns`` maps each output name to a source column name or expression,
    in output order. Unlike chained ``withColumnRenamed`` calls, a misspelt
    source column fails at analysis instead of being silently ignored.
    """
    return df.select(
        *[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in columns.items()]
    )


def add_data_source(df: DataFrame, label: str = "") -> DataFrame:
    """Stamp every row with the run's source label (empty text by default, never NULL)."""
    return df.withColumn("data_source", F.lit("" if label is None else label))


def add_ingestion_date(df: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Stamp every row with the load time, one value for the whole write."""
    return df.withColumn("ingestion_date", load_time(as_of))


def add_audit_columns(
    df: DataFrame, label: str = "", as_of: dt.datetime | None = None
) -> DataFrame:
    """Both audit stamps: ``data_source`` then ``ingestion_date``."""
    return add_ingestion_date(add_data_source(df, label), as_of)


def sort_ascending(df: DataFrame, *keys: str) -> DataFrame:
    """Global ascending sort on several keys, NULLs first."""
    return df.orderBy(*[F.asc_nulls_first(k) for k in keys])


ROWS_PER_TASK = 1_000_000


def clustered(df: DataFrame, *keys: str, rows: int) -> DataFrame:
    """``df`` with equal ``keys`` in one partition, in more partitions the more ``rows`` there are.

    Later windows and aggregates by these keys, or by more, need no further shuffle. They
    hold a partition's rows in memory, which therefore mustn't grow with the table, as it
    does with a fixed number of partitions or when small ones are merged by their packed size.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(tasks, *keys)
