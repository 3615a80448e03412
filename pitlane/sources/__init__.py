"""Readers, writers and declared schemas for raw files and Parquet tables."""

from pitlane.sources.readers import (
    RawSource,
    read_csv,
    read_json,
    read_parquet,
)
from pitlane.sources.sinks import replace_partitions, write_parquet

__all__ = [
    "RawSource",
    "read_csv",
    "read_json",
    "read_parquet",
    "replace_partitions",
    "write_parquet",
]
