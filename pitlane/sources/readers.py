"""Schema-first readers for raw text files and processed Parquet tables.

Every raw read passes a declared schema, so Spark never samples the files to
infer one. Reads are permissive by default, as Spark's are: a value that does
not fit its type becomes NULL and the rest of the row survives. Callers can
pass reader options such as ``mode="FAILFAST"`` to change that.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = True,
    **options: str,
) -> DataFrame:
    """Read a CSV file, or every file of a folder, under a declared schema.

    Columns bind by position; a header line, when present, is only skipped.
    Quoted fields may hold commas. A folder is read as one table and its files
    are concatenated, duplicates kept. Line-based CSV splits across tasks, so
    one large file is read in parallel.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("multiLine", False)
        .options(**options)
        .csv(path)
    )


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Read JSON under a declared schema, given as a StructType or a DDL string.

    With ``multi_line=False`` each line is one record (JSON Lines) and files
    split across tasks. With ``multi_line=True`` each file is one document and a
    top-level array gives one row per element; such files cannot be split, so
    parallelism comes from the number of files. Fields bind by name: extra keys
    are ignored and missing keys give NULL. A nested object maps to a struct
    field of the schema.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", multi_line)
        .options(**options)
        .json(path)
    )


_LISTING = threading.Lock()


@contextmanager
def _few_listing_tasks(spark: SparkSession, most: int = 64) -> Iterator[None]:
    """While this is open, Spark lists folders with at most ``most`` tasks.

    By default it takes a task per folder, up to 10,000, and starting a task takes
    longer than listing hundreds of folders.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with _LISTING:
        before = spark.conf.get(setting)
        spark.conf.set(setting, str(min(int(before), most)))
        try:
            yield
        finally:
            spark.conf.set(setting, before)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table, partitioned or not.

    Partition columns are recovered from ``column=value`` folder names and come
    last. Passing the table's schema fixes the partition column's type (it
    would otherwise be inferred from the folder names) and lets an empty table
    be read.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    with _few_listing_tasks(spark):
        return reader.parquet(path)


def fits_arrow(schema: StructType, column: str) -> bool:
    """Whether Spark and Arrow give the same values to files, and Python to folder names of ``column``."""
    plain = (NumericType, StringType, DateType, TimestampNTZType)
    return isinstance(schema[column].dataType, IntegralType) and all(
        isinstance(field.dataType, plain) for field in schema
    )


def disk_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it, or None if it isn't on a local or mounted disk."""
    context = spark.sparkContext
    named = context._jvm.org.apache.hadoop.fs.Path(path)
    files = named.getFileSystem(context._jsc.hadoopConfiguration())
    if files.getScheme() != "file":
        return None
    return os.path.realpath(files.makeQualified(named).toUri().getPath())


def read_all_folders(spark: SparkSession, path: str, schema: StructType, column: str) -> DataFrame:
    """Read a whole Parquet table that has one folder per value of ``column``, a whole number.

    ``column`` comes from the path of each file. The rows are those of ``read_parquet``,
    which also makes a list of all partitions, so that joins can leave some out. The time
    for that list grows with the square of the folders. On a local or mounted disk, Arrow
    reads the files, since Spark takes several milliseconds to open each.
    """
    schema = StructType([StructField(field.name, field.dataType) for field in schema])  # files may hold NULL
    root = disk_folder(spark, path)
    if root and os.path.isdir(root) and fits_arrow(schema, column):
        folders = [entry.name for entry in os.scandir(root) if entry.name.startswith(f"{column}=")]
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), len(folders) // 500)
        names = spark.createDataFrame(pa.table({"folder": pa.array(folders, pa.string())}))
        dealt = names.repartition(max(1, min(tasks, len(folders))))
        return dealt.mapInArrow(_folder_reader(root, schema, column), schema)
    stored = StructType([field for field in schema if field.name != column])
    folder = F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)
    # The folder of NULL has no number in its name.
    value = F.substring_index(folder, "=", -1).try_cast(schema[column].dataType)
    with _few_listing_tasks(spark):
        files = spark.read.schema(stored).option("recursiveFileLookup", True).parquet(path)
    return files.select("*", value.alias(column)).select(schema.names)


def _folder_reader(
    root: str, schema: StructType, column: str, batch_rows: int = 10_000
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads all files of the named folders; rows of small files share a batch."""

    def parts(folder: str, target: pa.Schema) -> Iterator[pa.RecordBatch]:
        name = folder.partition("=")[2]
        value = pa.scalar(None if name == "__HIVE_DEFAULT_PARTITION__" else int(name), target.field(column).type)
        for entry in os.scandir(f"{root}/{folder}"):
            if entry.name.startswith(("_", ".")):
                continue
            with pq.ParquetFile(entry.path) as file:
                known = set(file.schema_arrow.names)
                for rows in file.iter_batches(batch_rows, use_threads=False):
                    yield pa.RecordBatch.from_arrays([
                        pa.repeat(value, len(rows)) if field.name == column
                        else rows.column(field.name).cast(field.type) if field.name in known
                        else pa.nulls(len(rows), field.type)
                        for field in target
                    ], schema=target)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(schema)
        held, count = [], 0
        for batch in batches:
            for folder in batch.column("folder").to_pylist():
                for rows in parts(folder, target):
                    held.append(rows)
                    count += len(rows)
                    if count >= batch_rows:
                        yield from pa.Table.from_batches(held, target).combine_chunks().to_batches()
                        held, count = [], 0
        yield from pa.Table.from_batches(held, target).combine_chunks().to_batches()

    return read


@dataclass(frozen=True)
class RawSource:
    """Where one raw dataset lives and how it is laid out.

    ``fmt`` is ``csv``, ``json`` or ``parquet``. ``multi_line`` applies to JSON,
    ``header`` to CSV. ``options`` go to the reader unchanged.
    """

    path: str
    fmt: str
    header: bool = True
    multi_line: bool = False
    options: dict = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        if self.fmt == "csv":
            return read_csv(spark, self.path, schema, header=self.header, **self.options)
        if self.fmt == "json":
            return read_json(
                spark, self.path, schema, multi_line=self.multi_line, **self.options
            )
        if self.fmt == "parquet":
            return spark.read.schema(schema).options(**self.options).parquet(self.path)
        raise ValueError(f"unknown raw format {self.fmt!r}")
