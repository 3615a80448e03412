"""Slow phases, results against laps, pit lane overlaps and the points cube against reference queries."""

import pytest

from pitlane.plans import pits


def test_stops_that_touch_but_do_not_overlap(spark):
    # Made-up stops: (race, driver, stop, lap, time, duration, milliseconds).
    rows = [
        (1, 1, "1", 5, "23:59:50", None, 30_000), (1, 2, "1", 5, "23:59:50", None, 10_000),
        (1, 3, "1", 5, "24:00:00", None, 30_000), (1, 4, "1", 5, "23:59:30", None, 20_000),
        (1, 1, "2", 9, "12:00:00", None, 7_200_000), (1, 2, "2", 9, "13:59:59", None, 20_000),
        (2, 5, "1", 5, "23:59:50", None, 30_000), (1, 1, "1", 5, "23:59:50", None, 30_000),
    ]
    stops = spark.createDataFrame(rows, "race_id long, driver_id long, stop string, lap int, time string, duration string, milliseconds int")
    got = sorted(map(tuple, pits.pit_lane_overlaps(stops).collect()))
    assert got == [(1, 1, "1", 2, "1", 10_000), (1, 1, "2", 2, "2", 1_000)]
