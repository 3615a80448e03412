"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.session import new_work_dir


# Rows that go to a Python worker at a time. Spark's default of 10,000 suits short
# rows; as many long texts would fill the memory beside the heap.
BATCH_ROWS = 1000


@contextmanager
def short_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside send ``BATCH_ROWS`` rows at a time to Python workers."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared root and read back.

    Later steps then neither repeat the work behind it nor depend on the
    executors that did it.
    """
    path = new_work_dir(df.sparkSession, name)
    with short_batches(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame, text_col: str) -> int:
    """Total UTF-8 length of a text column, for sizing blocks and buckets."""
    return docs.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0


def saved_blocks(df: DataFrame, name: str, column: str) -> dict[int, str]:
    """Writes ``df`` with a folder of the shared root for each value of ``column``, and lists these.

    Tasks read the folders one at a time with ``read_block``, so a table that every
    task needs neither passes through Spark's driver nor has to fit into memory.
    """
    path = new_work_dir(df.sparkSession, name)
    df.repartition(column).write.partitionBy(column).parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path).select(column).distinct()
    return {value: f"{path}/{column}={value}" for (value,) in sorted(written.collect())}


def dealt_by_size(df: DataFrame, text_col: str, block_bytes: int) -> DataFrame:
    """``df`` with a number ``block``: rows in groups of about ``block_bytes`` of text, by their hash."""
    blocks = max(1, math.ceil(text_bytes(df, text_col) / block_bytes))
    return df.withColumn("block", F.pmod(F.xxhash64(*df.columns), F.lit(blocks)).cast("int"))


def read_block(folder: str) -> pa.Table:
    """The rows of one folder of ``saved_blocks``, for use in tasks."""
    system, path = fs.FileSystem.from_uri(folder)
    return pq.read_table(path, filesystem=system, partitioning=None)
