"""Declared schemas of the eight raw racing datasets.

Raw files are always read under these schemas; nothing is inferred. Field
names are those of the raw files (camelCase). Ids are 64-bit. Spark does not
enforce nullability on file reads, so every field is declared nullable and a
missing key loads as NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _fields(*pairs) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


CIRCUITS = _fields(
    ("circuitId", LongType()),
    ("circuitRef", StringType()),
    ("name", StringType()),
    ("location", StringType()),
    ("country", StringType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("alt", IntegerType()),
    ("url", StringType()),
)

RACES = _fields(
    ("raceId", LongType()),
    ("year", IntegerType()),
    ("round", IntegerType()),
    ("circuitId", LongType()),
    ("name", StringType()),
    ("date", StringType()),
    ("time", StringType()),
    ("url", StringType()),
)

# Constructors are declared as a DDL string, which Spark parses into the same
# kind of StructType.
CONSTRUCTORS_DDL = (
    "constructorId BIGINT, constructorRef STRING, name STRING, "
    "nationality STRING, url STRING"
)

DRIVER_NAME = _fields(("forename", StringType()), ("surname", StringType()))

DRIVERS = _fields(
    ("driverId", LongType()),
    ("driverRef", StringType()),
    ("number", IntegerType()),
    ("code", StringType()),
    ("name", DRIVER_NAME),
    ("dob", DateType()),
    ("nationality", StringType()),
    ("url", StringType()),
)

RESULTS = _fields(
    ("resultId", LongType()),
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("constructorId", LongType()),
    ("number", IntegerType()),
    ("grid", IntegerType()),
    ("position", IntegerType()),
    ("positionText", StringType()),
    ("positionOrder", IntegerType()),
    ("points", FloatType()),
    ("laps", IntegerType()),
    ("time", StringType()),
    ("milliseconds", IntegerType()),
    ("fastestLap", IntegerType()),
    ("rank", IntegerType()),
    ("fastestLapTime", StringType()),
    ("fastestLapSpeed", FloatType()),
    ("statusId", IntegerType()),
)

PIT_STOPS = _fields(
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("stop", StringType()),
    ("lap", IntegerType()),
    ("time", StringType()),
    ("duration", StringType()),
    ("milliseconds", IntegerType()),
)

LAP_TIMES = _fields(
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("lap", IntegerType()),
    ("position", IntegerType()),
    ("time", StringType()),
    ("milliseconds", IntegerType()),
)

QUALIFYING = _fields(
    ("qualifyId", LongType()),
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("constructorId", LongType()),
    ("number", IntegerType()),
    ("position", IntegerType()),
    ("q1", StringType()),
    ("q2", StringType()),
    ("q3", StringType()),
)
