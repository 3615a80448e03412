"""Loading raw racing datasets into processed Parquet tables.

Each of the eight datasets is described once, as data: its declared raw
schema, how its raw files are laid out, the processed columns and the
partition column. One loader reads any of them, conforms the columns, adds
the audit stamps and replaces the processed table. A load is a single scan,
projection and write with no shuffle beyond the rebalance of partitioned
writes.

Raw data can arrive in the classic layout (CSV and JSON files, see
``raw_file_layout``) or as one Parquet file per dataset (``parquet_layout``);
the declared schema is applied in both cases.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from pitlane.functions.expressions import full_name, race_timestamp
from pitlane.operators.transforms import add_audit_columns, conform
from pitlane.session import new_work_dir
from pitlane.sources import schemas
from pitlane.sources.readers import RawSource, read_all_folders, read_parquet
from pitlane.sources.sinks import write_parquet

AUDIT = ("data_source", "ingestion_date")


@dataclass(frozen=True)
class Dataset:
    """One raw dataset and the processed table made from it.

    ``columns`` maps processed names to raw column names, or to functions that
    build the derived column expression.
    """

    name: str
    schema: StructType | str
    raw_file: str
    raw_format: str
    columns: dict
    order: tuple[str, ...]
    partition_by: str | None = None
    header: bool = True
    multi_line: bool = False

    def processed_schema(self) -> StructType:
        """The processed table's schema, used to read it back with fixed types."""
        return processed_schema(self)


DATASETS: dict[str, Dataset] = {
    d.name: d
    for d in (
        Dataset(
            "circuits",
            schemas.CIRCUITS,
            "circuits.csv",
            "csv",
            {
                "circuit_id": "circuitId",
                "circuit_ref": "circuitRef",
                "name": "name",
                "location": "location",
                "country": "country",
                "latitude": "lat",
                "longitude": "lng",
                "altitude": "alt",
            },
            (
                "circuit_id", "circuit_ref", "name", "location", "country",
                "latitude", "longitude", "altitude", *AUDIT,
            ),
        ),
        Dataset(
            "races",
            schemas.RACES,
            "races.csv",
            "csv",
            {
                "race_id": "raceId",
                "race_year": "year",
                "round": "round",
                "circuit_id": "circuitId",
                "name": "name",
                "race_timestamp": lambda: race_timestamp("date", "time"),
            },
            (
                "race_id", "race_year", "round", "circuit_id", "name",
                "data_source", "race_timestamp", "ingestion_date",
            ),
            partition_by="race_year",
        ),
        Dataset(
            "constructors",
            schemas.CONSTRUCTORS_DDL,
            "constructors.json",
            "json",
            {
                "constructor_id": "constructorId",
                "constructor_ref": "constructorRef",
                "name": "name",
                "nationality": "nationality",
            },
            ("constructor_id", "constructor_ref", "name", "nationality", *AUDIT),
        ),
        Dataset(
            "drivers",
            schemas.DRIVERS,
            "drivers.json",
            "json",
            {
                "driver_id": "driverId",
                "driver_ref": "driverRef",
                "number": "number",
                "code": "code",
                "name": lambda: full_name("name"),
                "dob": "dob",
                "nationality": "nationality",
            },
            ("driver_id", "driver_ref", "number", "code", "name", "dob", "nationality", *AUDIT),
        ),
        Dataset(
            "results",
            schemas.RESULTS,
            "results.json",
            "json",
            {
                "result_id": "resultId",
                "race_id": "raceId",
                "driver_id": "driverId",
                "constructor_id": "constructorId",
                "number": "number",
                "grid": "grid",
                "position": "position",
                "position_text": "positionText",
                "position_order": "positionOrder",
                "points": "points",
                "laps": "laps",
                "time": "time",
                "milliseconds": "milliseconds",
                "fastest_lap": "fastestLap",
                "rank": "rank",
                "fastest_lap_time": "fastestLapTime",
                "fastest_lap_speed": "fastestLapSpeed",
            },
            (
                "result_id", "race_id", "driver_id", "constructor_id", "number", "grid",
                "position", "position_text", "position_order", "points", "laps", "time",
                "milliseconds", "fastest_lap", "rank", "fastest_lap_time",
                "fastest_lap_speed", *AUDIT,
            ),
            partition_by="race_id",
        ),
        Dataset(
            "pit_stops",
            schemas.PIT_STOPS,
            "pit_stops.json",
            "json",
            {
                "race_id": "raceId",
                "driver_id": "driverId",
                "stop": "stop",
                "lap": "lap",
                "time": "time",
                "duration": "duration",
                "milliseconds": "milliseconds",
            },
            ("race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds", *AUDIT),
            multi_line=True,
        ),
        Dataset(
            "lap_times",
            schemas.LAP_TIMES,
            "lap_times",
            "csv",
            {
                "race_id": "raceId",
                "driver_id": "driverId",
                "lap": "lap",
                "position": "position",
                "time": "time",
                "milliseconds": "milliseconds",
            },
            ("race_id", "driver_id", "lap", "position", "time", "milliseconds", *AUDIT),
            header=False,
        ),
        Dataset(
            "qualifying",
            schemas.QUALIFYING,
            "qualifying",
            "json",
            {
                "qualify_id": "qualifyId",
                "race_id": "raceId",
                "driver_id": "driverId",
                "constructor_id": "constructorId",
                "number": "number",
                "position": "position",
                "q1": "q1",
                "q2": "q2",
                "q3": "q3",
            },
            (
                "qualify_id", "race_id", "driver_id", "constructor_id", "number",
                "position", "q1", "q2", "q3", *AUDIT,
            ),
            multi_line=True,
        ),
    )
}

TABLE_NAMES = tuple(DATASETS)


def raw_file_layout(raw_root: str) -> dict[str, RawSource]:
    """Raw files as CSV and JSON under one folder.

    circuits.csv and races.csv have a header; constructors, drivers and
    results are JSON Lines; pit_stops.json is one multi-line JSON array;
    lap_times/ holds headerless CSV files and qualifying/ multi-line JSON
    documents.
    """
    root = raw_root.rstrip("/")
    return {
        d.name: RawSource(
            f"{root}/{d.raw_file}", d.raw_format, header=d.header, multi_line=d.multi_line
        )
        for d in DATASETS.values()
    }


def parquet_layout(raw_root: str) -> dict[str, RawSource]:
    """Raw datasets landed as Parquet, one ``{name}.parquet`` per dataset."""
    root = raw_root.rstrip("/")
    return {name: RawSource(f"{root}/{name}.parquet", "parquet") for name in DATASETS}


def read_raw(spark: SparkSession, name: str, source: RawSource) -> DataFrame:
    """A raw dataset under its declared schema."""
    return source.read(spark, DATASETS[name].schema)


def conform_table(
    name: str, raw: DataFrame, label: str = "", as_of: dt.datetime | None = None
) -> DataFrame:
    """Turn raw rows into processed rows: rename, derive, drop, stamp, order.

    Every raw row gives one processed row; nothing is checked or removed.
    """
    spec = DATASETS[name]
    columns = {out: src() if callable(src) else src for out, src in spec.columns.items()}
    shaped = add_audit_columns(conform(raw, columns), label, as_of)
    return shaped.select(*spec.order)


def processed_schema(spec: Dataset) -> StructType:
    """Schema of a processed table in its file order (partition column last)."""
    types = {
        "circuit_id": LongType(), "race_id": LongType(), "driver_id": LongType(),
        "constructor_id": LongType(), "result_id": LongType(), "qualify_id": LongType(),
        "race_year": IntegerType(), "round": IntegerType(), "altitude": IntegerType(),
        "number": IntegerType(), "grid": IntegerType(), "position": IntegerType(),
        "position_order": IntegerType(), "laps": IntegerType(), "milliseconds": IntegerType(),
        "fastest_lap": IntegerType(), "rank": IntegerType(), "lap": IntegerType(),
        "latitude": DoubleType(), "longitude": DoubleType(), "points": FloatType(),
        "fastest_lap_speed": FloatType(), "dob": DateType(),
        "race_timestamp": TimestampNTZType(), "ingestion_date": TimestampNTZType(),
    }
    names = [c for c in spec.order if c != spec.partition_by]
    if spec.partition_by:
        names.append(spec.partition_by)
    return StructType([StructField(c, types.get(c, StringType()), True) for c in names])


def read_processed(spark: SparkSession, name: str, processed_root: str, prune: bool = False) -> DataFrame:
    """Read a processed table back with its declared types and column order.

    With ``prune``, filters and joins can leave folders of a partitioned table unread. That
    takes long to plan for tables of many folders, so leave it out where all rows are needed.
    """
    spec = DATASETS[name]
    path, schema = f"{processed_root.rstrip('/')}/{name}", spec.processed_schema()
    if spec.partition_by and not prune:
        df = read_all_folders(spark, path, schema, spec.partition_by)
    else:
        df = read_parquet(spark, path, schema)
    return df.select(*spec.order)


def ingest(
    spark: SparkSession,
    name: str,
    source: RawSource,
    processed_root: str,
    label: str = "",
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Load one raw dataset into its processed table, replacing the whole table.

    Returns the table read back from storage. A rerun after a failure writes
    the table again from scratch, so no partial or doubled rows remain.
    """
    spec = DATASETS[name]
    processed = conform_table(name, read_raw(spark, name, source), label, as_of)
    write_parquet(processed, f"{processed_root.rstrip('/')}/{name}", partition_by=spec.partition_by)
    return read_processed(spark, name, processed_root)


class IngestError(RuntimeError):
    """A load of ``ingest_all`` failed; ``table`` names it."""

    def __init__(self, table: str, cause: Exception):
        super().__init__(f"loading {table} failed: {cause}")
        self.table = table


def ingest_all(
    spark: SparkSession,
    sources: dict[str, RawSource],
    processed_root: str,
    label: str = "",
    as_of: dt.datetime | None = None,
    parallel_loads: int = 4,
) -> DataFrame:
    """Refresh all eight processed tables under one label and count each read-back.

    The loads are independent, so up to ``parallel_loads`` run at once as
    separate Spark jobs; small tables then finish while the large ones still
    write. The first failure stops the run: loads not yet started are
    cancelled, running ones finish, and the first failed table in dataset
    order is raised as an ``IngestError``. A rerun replaces every table again.
    The result has one row per table (``table_name``, ``row_count``), counted
    from the written tables.
    """

    def load(name: str) -> DataFrame:
        return ingest(spark, name, sources[name], processed_root, label, as_of)

    with ThreadPoolExecutor(max_workers=max(1, parallel_loads)) as pool:
        futures = {name: pool.submit(load, name) for name in TABLE_NAMES}
        for done in as_completed(futures.values()):
            if done.exception() is not None:
                for pending in futures.values():
                    pending.cancel()
                break
    for name in TABLE_NAMES:
        if not futures[name].cancelled() and futures[name].exception() is not None:
            error = futures[name].exception()
            raise IngestError(name, error) from error
    counts = []
    for name in TABLE_NAMES:
        counts.append(
            futures[name].result().agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, counts)


class Tables:
    """Processed views of raw datasets, conformed on the fly without writing.

    Jobs that report on processed tables take their inputs from here when the
    raw data is at hand, so a report is one plan from the raw scans to the
    result and Catalyst can push filters and column pruning into the scans.
    ``raw(name)`` gives the raw rows, ``processed(name)`` the conformed ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: dict[str, RawSource],
        label: str = "",
        as_of: dt.datetime | None = None,
    ):
        self.spark = spark
        self.sources = sources
        self.label = label
        self.as_of = as_of

    @classmethod
    def from_parquet(cls, spark: SparkSession, raw_root: str, **kwargs) -> "Tables":
        return cls(spark, parquet_layout(raw_root), **kwargs)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, name, self.sources[name])

    def processed(self, name: str) -> DataFrame:
        return conform_table(name, self.raw(name), self.label, self.as_of)


class Lake:
    """Processed tables already written under one root, with the ``Tables`` interface.

    Reports built on these read the partitioned tables, so a filter on races
    prunes the results folders at run time (dynamic partition pruning): only
    the selected races' results are read. Reports on all races need no pruning
    and are planned faster without it (``prune=False``).
    """

    def __init__(self, spark: SparkSession, processed_root: str, prune: bool = True):
        self.spark = spark
        self.processed_root = processed_root
        self.prune = prune

    def processed(self, name: str) -> DataFrame:
        return read_processed(self.spark, name, self.processed_root, self.prune)


# How a folder of raw data is laid out, by name.
LAYOUTS = {"parquet": parquet_layout, "files": raw_file_layout}


def _ingest_job(name: str):
    def job(
        spark: SparkSession,
        source_dir: str,
        label: str = "",
        processed_root: str | None = None,
        layout: str = "parquet",
    ) -> DataFrame:
        root = processed_root or new_work_dir(spark, "processed")
        return ingest(spark, name, LAYOUTS[layout](source_dir)[name], root, label)

    job.__name__ = f"ingest_{name}_job"
    job.__doc__ = (
        f"Load the raw {name} data of ``source_dir`` into the processed {name} table, "
        f"replacing any earlier one, and return it as read back. Without "
        f"``processed_root`` the table goes to a fresh folder under the shared one. "
        f"``layout`` is a key of ``LAYOUTS``."
    )
    return job


ingest_circuits_job = _ingest_job("circuits")
ingest_races_job = _ingest_job("races")
ingest_constructors_job = _ingest_job("constructors")
ingest_drivers_job = _ingest_job("drivers")
ingest_results_job = _ingest_job("results")
ingest_pit_stops_job = _ingest_job("pit_stops")
ingest_lap_times_job = _ingest_job("lap_times")
ingest_qualifying_job = _ingest_job("qualifying")


def ingest_all_job(
    spark: SparkSession,
    source_dir: str,
    label: str = "",
    processed_root: str | None = None,
    layout: str = "parquet",
) -> DataFrame:
    """Refresh all eight tables from ``source_dir``; arguments as for the single loads."""
    root = processed_root or new_work_dir(spark, "processed")
    return ingest_all(spark, LAYOUTS[layout](source_dir), root, label)
