"""Team spells, ratings, race pace and overtakes: against DuckDB, and ratings against plain Python."""

from collections import defaultdict

import pytest

from pitlane.plans import careers
from tests.helpers import data_dir, duck, duck_rows


def test_ratings_follow_from_each_race_in_turn(spark):
    source = data_dir("odd")
    rows = duck_rows(duck(source), """
        SELECT r.year, r.date, r.raceId, s.driverId, min(s.positionOrder)
        FROM results s JOIN races r ON s.raceId = r.raceId GROUP BY ALL ORDER BY 1, 2, 3
    """)
    races = defaultdict(dict)
    for year, _, race, driver, place in rows:
        races[year, race][driver] = place
    want, ratings = {}, defaultdict(lambda: 1500.0)
    for (year, race), places in races.items():
        before = {driver: ratings[year, driver] for driver in places}
        for a in places:
            gained = 0.0
            for b in places:
                if a != b:
                    scored = (places[a] < places[b]) + 0.5 * (places[a] == places[b])
                    gained += scored - 1 / (1 + 10 ** ((before[b] - before[a]) / 400))
            ratings[year, a] += 32 * gained / max(1, len(places) - 1)
            want[year, race, a] = ratings[year, a]
    got = {tuple(row)[:3]: row.rating for row in careers.season_driver_ratings_job(spark, source).collect()}
    assert got == pytest.approx(want)
