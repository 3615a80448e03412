"""Every column of the eight loaded tables, against DuckDB over the raw ones."""

import pytest

from pitlane.plans import ingest
from pitlane.plans.sql_snippets import FULL_NAME, RACE_TS
from tests.helpers import assert_same_rows, data_dir, duck

LOADED = {
    "circuits": "circuitId, circuitRef, name, location, country, lat, lng, alt",
    "races": f"raceId, year, round, circuitId, name, 'nightly', {RACE_TS}",
    "constructors": "constructorId, constructorRef, name, nationality",
    "drivers": f"driverId, driverRef, number, code, {FULL_NAME}, dob, nationality",
    "results": "resultId, raceId, driverId, constructorId, number, grid, position, positionText,"
               " positionOrder, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime,"
               " fastestLapSpeed",
    "pit_stops": "raceId, driverId, stop, lap, time, duration, milliseconds",
    "lap_times": "raceId, driverId, lap, position, time, milliseconds",
    "qualifying": "qualifyId, raceId, driverId, constructorId, number, position, q1, q2, q3",
}


@pytest.mark.parametrize("name", LOADED)
def test_columns_hold_their_raw_values(spark, name):
    source = data_dir("odd")
    table = getattr(ingest, f"ingest_{name}_job")(spark, source, "nightly").drop("ingestion_date")
    columns = LOADED[name] if "'nightly'" in LOADED[name] else f"{LOADED[name]}, 'nightly'"
    assert_same_rows(table, duck(source), f"SELECT {columns} FROM {name}")
