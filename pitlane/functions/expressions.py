"""Column expressions shared by the jobs.

All of them are built from Spark's own functions and run inside whole-stage
code generation, except ``name_key``, which needs Unicode normalisation that
Spark SQL lacks and is an Arrow-batched pandas function.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The text that a race's date and start time are joined into: yyyy-MM-dd HH:mm:ss.
RACE_TIMESTAMP_REGEX = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Lap and qualifying times: minutes, two-digit seconds under 60, milliseconds.
LAP_TIME_REGEX = r"\A([0-9]+):([0-5][0-9])\.([0-9]{3})\z"
# Pit stop durations under a minute: seconds and milliseconds.
SECONDS_REGEX = r"\A([0-9]+)\.([0-9]{3})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(name: Column | str) -> Column:
    """Forename, one space, surname from a name struct.

    NULL when the struct or either part is NULL (``concat`` semantics); parts
    are joined exactly as stored, leading spaces and accents included.
    """
    name = _col(name)
    return F.concat(name.getField("forename"), F.lit(" "), name.getField("surname"))


def race_timestamp(date: Column | str, time: Column | str) -> Column:
    """Join a race's date and start time and parse them as one UTC wall-clock time.

    The text must match ``yyyy-MM-dd HH:mm:ss`` exactly and name a real day and
    time; otherwise (``\\N``, ``TBC``, ``14:00``, the 30th of February, NULL
    parts) the result is NULL rather than an error or a substitute midnight.
    The value is a timestamp without time zone, so it reads the same in every
    session time zone.
    """
    text = F.concat(_col(date), F.lit(" "), _col(time))
    return F.when(text.rlike(RACE_TIMESTAMP_REGEX), text.try_cast("timestamp_ntz"))


def load_time(as_of: dt.datetime | None = None) -> Column:
    """The load time stamped on rows, in UTC: the query's start time, or a fixed ``as_of``.

    ``current_timestamp`` is evaluated once per query, so every row of one
    write gets the same value. A fixed ``as_of`` (a naive datetime) is taken
    as the wall-clock time it names, with no time-zone conversion.
    """
    if as_of is not None:
        return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    # A cast would give the wall-clock time of the session's zone.
    return F.expr(
        "timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval("
        "0, 0, 0, cast(unix_micros(current_timestamp()) / 1000000bd as decimal(18, 6)))"
    )


def equals_ignore_case(column: Column | str, text: str) -> Column:
    """True where the column equals ``text`` ignoring letter case; spaces count."""
    return F.upper(_col(column)) == F.upper(F.lit(text))


def lap_time_ms(text: Column | str) -> Column:
    """Milliseconds of an ``m:ss.SSS`` time text; NULL for anything else.

    ``\\N``, empty text, NULL and malformed text all give NULL, as do times beyond an int.
    """
    text = _col(text)
    minutes, seconds, millis = (
        F.regexp_extract(text, LAP_TIME_REGEX, i).try_cast("long") for i in (1, 2, 3)
    )
    value = F.try_add(F.try_multiply(minutes, F.lit(60000)), seconds * 1000 + millis)
    return F.when(text.rlike(LAP_TIME_REGEX), value.try_cast("int"))


def duration_ms(text: Column | str) -> Column:
    """Milliseconds of a pit duration, ``s.SSS`` or ``m:ss.SSS``; NULL otherwise."""
    text = _col(text)
    secs = F.regexp_extract(text, SECONDS_REGEX, 1).try_cast("long")
    frac = F.regexp_extract(text, SECONDS_REGEX, 2).try_cast("long")
    short = F.try_add(F.try_multiply(secs, F.lit(1000)), frac).try_cast("int")
    return F.when(text.rlike(SECONDS_REGEX), short).otherwise(lap_time_ms(text))


def name_key(forename: Column | str, surname: Column | str) -> Column:
    """A person's name as a matching key.

    Each part is NFC-normalised (so composed and decomposed accents agree),
    stripped of surrounding white space and lower-cased. NULL if either part
    is NULL. The pandas function is defined here, not at module level, so it
    is shipped to Python workers by value and they need no copy of this
    package.
    """

    def normalise(values: pd.Series) -> pd.Series:
        return values.map(
            lambda s: unicodedata.normalize("NFC", s).strip().lower(), na_action="ignore"
        )

    part_key = F.pandas_udf(normalise, StringType())
    return F.when(
        _col(forename).isNotNull() & _col(surname).isNotNull(),
        F.concat_ws("\u0000", part_key(_col(forename)), part_key(_col(surname))),
    )
