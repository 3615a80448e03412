"""Scalar column expressions: names, timestamps, time texts and audit stamps."""

from pitlane.functions.expressions import (
    duration_ms,
    equals_ignore_case,
    full_name,
    lap_time_ms,
    load_time,
    name_key,
    race_timestamp,
)

__all__ = [
    "duration_ms",
    "equals_ignore_case",
    "full_name",
    "lap_time_ms",
    "load_time",
    "name_key",
    "race_timestamp",
]
