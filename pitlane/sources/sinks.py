"""Parquet writers for processed and presentation tables.

Writes are whole-table replacements by default, as in the batch refreshes
this library runs. A partitioned write first rebalances rows on the partition
column, so each folder gets a few files instead of one per task, while
adaptive execution still splits a partition value that holds many rows.

On a local or mounted disk, Hadoop starts up to six processes for each file it
makes. A table with a folder per race then takes far longer to write than its
rows need, so there tasks write the files of such a table with Arrow.
"""

from __future__ import annotations

import errno
import glob
import os
import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from pitlane.sources.readers import disk_folder, fits_arrow, read_parquet


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: str | Sequence[str] | None = None,
) -> None:
    """Write ``df`` as a Parquet table.

    ``mode`` is ``overwrite`` (replace the whole table, every old partition
    included), ``errorifexists`` (create only; fail if the path exists) or
    ``append``. With ``partition_by`` one folder is written per value.
    """
    columns = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    if mode == "overwrite" and len(columns) == 1 and fits_arrow(df.schema, columns[0]):
        folder = disk_folder(df.sparkSession, path)
        if folder:
            _replace_with_folders(df, path, folder, columns[0])
            return
    writer_df = _rebalanced(df, columns) if columns else df
    writer = writer_df.write.mode(mode)
    if columns:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*columns)
    writer.parquet(path)


def _rebalanced(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write.

    Starting from the session's shuffle partition count keeps one writer per
    core even for small tables, while adaptive execution still merges tiny
    partitions and splits a partition value that holds many rows.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint("rebalance", shuffle_partitions, *columns)


def _replace_with_folders(df: DataFrame, path: str, folder: str, column: str) -> None:
    """Replace the table at ``path`` with one folder per value of ``column``.

    The new table is built beside the old one and takes its place in one step,
    so a failed write leaves the old table as it was.
    """
    with _drafted(df, folder, column) as table:
        (
            df.limit(0).write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .partitionBy(column).parquet(path)
        )
        os.rename(table, folder)
    open(f"{folder}/_SUCCESS", "w").close()


@contextmanager
def _drafted(df: DataFrame, folder: str, column: str) -> Iterator[str]:
    """``df`` written beside ``folder`` with one folder per value of ``column``, until this is closed.

    All tasks write to the same folders, and each attempt of a task notes that it began.
    Files of attempts that didn't end well are removed once no attempt can add any.
    """
    draft = os.path.join(os.path.dirname(folder), f"_{os.path.basename(folder)}-{uuid.uuid4().hex}")
    written, table, attempts = f"{draft}/written", f"{draft}/table", f"{draft}/attempts"
    try:
        os.makedirs(written)
        os.mkdir(attempts)
        sorted_rows = _rebalanced(df, [column]).sortWithinPartitions(column)
        ended = sorted_rows.mapInArrow(_folder_writer(written, attempts, column), "attempt string").collect()
        os.rename(written, table)
        failed = set(os.listdir(attempts)) - {attempt for (attempt,) in ended}
        if failed:
            for file in glob.iglob(f"{glob.escape(table)}/*/*"):
                if os.path.basename(file).removeprefix("part-").split(".")[0] in failed:
                    os.remove(file)
        yield table
    finally:
        shutil.rmtree(draft, ignore_errors=True)


def _folder_writer(
    written: str, attempts: str, column: str
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes rows sorted by ``column`` as one file per value; returns the attempt that wrote them."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = uuid.uuid4().hex
        open(f"{attempts}/{attempt}", "w").close()
        current, file = None, None
        for batch in batches:
            runs = pc.run_end_encode(batch.column(column))
            rows = batch.drop_columns([column])
            start = 0
            for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if file is None or value != current:
                    if file is not None:
                        file.close()
                    current = value
                    at = f"{written}/{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
                    with suppress(FileExistsError):
                        os.mkdir(at)
                    name = f"{at}/part-{attempt}.snappy.parquet"
                    file = pq.ParquetWriter(name, rows.schema, use_dictionary=False, store_schema=False)
                file.write_batch(rows.slice(start, end - start))
                start = end
        if file is not None:
            file.close()
        yield pa.RecordBatch.from_pydict({"attempt": [attempt]})

    return write


def replace_partitions(df: DataFrame, path: str, partition_by: str | Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; leave all others alone.

    Writing the same rows twice gives the same table. Partitions that the table
    has already are replaced by Spark's dynamic partition overwrite.
    """
    columns = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    folder = disk_folder(df.sparkSession, path) if len(columns) == 1 and fits_arrow(df.schema, columns[0]) else None
    if not folder:
        _overwrite_partitions(df, path, columns)
        return
    with _drafted(df, folder, columns[0]) as table:
        os.makedirs(folder, exist_ok=True)
        if not _move_new_folders(table, folder):
            known = read_parquet(df.sparkSession, f"file://{quote(table)}", df.schema).select(df.columns)
            _overwrite_partitions(known, path, columns)


def _overwrite_partitions(df: DataFrame, path: str, columns: list[str]) -> None:
    (
        _rebalanced(df, columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def _move_new_folders(source: str, target: str) -> bool:
    """Move the folders that ``target`` doesn't have yet; returns whether these were all."""
    moved_all = True
    for entry in list(os.scandir(source)):
        try:
            os.rename(entry.path, f"{target}/{entry.name}")
        except OSError as error:
            if error.errno not in (errno.ENOTEMPTY, errno.EEXIST):
                raise
            moved_all = False
    return moved_all
