"""Stored tables that are replaced as a whole while others read them.

Each version is a folder of its own; a small file names the current one. It is
put in place by one rename after the version is complete, so a reader sees the
old rows or the new ones, and a write that fails changes nothing. HDFS renames
atomically; object stores may not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "CURRENT"


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the table stored under ``root``."""
    version = spark.read.text(f"{root}/{POINTER}").first()[0]
    return spark.read.parquet(f"{root}/{version}")


def replace_current(df: DataFrame, root: str) -> DataFrame:
    """Store ``df`` under ``root`` as the current version and return it as read back.

    ``df`` may read the version it replaces, which stays for those still using it.
    """
    spark = df.sparkSession
    version = f"version-{uuid.uuid4().hex}"
    df.write.parquet(f"{root}/{version}")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    pointer, draft = hadoop.Path(f"{root}/{POINTER}"), hadoop.Path(f"{root}/_{version}")
    out = pointer.getFileSystem(settings).create(draft)
    out.writeBytes(version)
    out.close()
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    files = hadoop.FileContext.getFileContext(pointer.getFileSystem(settings).getUri(), settings)
    files.rename(draft, pointer, overwrite)
    return read_current(spark, root)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder. For folders that the same run has made, never for one that a caller names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
