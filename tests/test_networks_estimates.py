"""Graph jobs against brute-force versions; estimates against exact answers within their bounds."""

from collections import defaultdict, deque

import numpy as np
import pytest

from pitlane.plans import estimates, networks
from tests.helpers import data_dir, duck


def _entries(con, where=""):
    return con.execute(
        "SELECT DISTINCT ON (resultId) raceId, driverId, constructorId, positionOrder "
        f"FROM results WHERE raceId IS NOT NULL AND driverId IS NOT NULL {where}"
    ).fetchall()


def brute_pagerank(rows, damping=0.85):
    drivers = sorted({d for _, d, _, _ in rows})
    index = {d: i for i, d in enumerate(drivers)}
    n = len(drivers)
    w = np.zeros((n, n))
    by_race = defaultdict(list)
    for race, driver, _, order in rows:
        by_race[race].append((driver, order))
    for entries in by_race.values():
        for u, pu in entries:
            for v, pv in entries:
                if pu is not None and pv is not None and pu > pv:
                    w[index[u], index[v]] += 1
    out = w.sum(axis=1)
    score = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                flow += score[u] * w[u] / out[u]
        dangling = score[out == 0].sum()
        new = (1 - damping) / n + damping * (flow + dangling / n)
        if np.abs(new - score).max() < 1e-15:
            break
        score = new
    return {d: score[index[d]] for d in drivers}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pagerank_matches_power_iteration(spark, name):
    d = data_dir(name)
    want = brute_pagerank(_entries(duck(d)))
    got = {r.driver_id: r.score for r in networks.driver_pagerank_job(spark, d).collect()}
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)
    for driver, score in want.items():
        assert got[driver] == pytest.approx(score, rel=1e-3)


def brute_components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    cars = defaultdict(list)
    for race, driver, team, _ in rows:
        if team is None:
            continue
        parent.setdefault(driver, driver)
        cars[(race, team)].append(driver)
    for members in cars.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for d in parent:
        groups[find(d)].append(d)
    return {d: min(g) for g in groups.values() for d in g}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_teammate_components_match_union_find(spark, name):
    d = data_dir(name)
    con = duck(d)
    rows = con.execute(
        "SELECT raceId, driverId, constructorId, positionOrder FROM results "
        "WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL"
    ).fetchall()
    got = {r.driver_id: r.component for r in networks.teammate_components_job(spark, d).collect()}
    assert got == brute_components(rows)


def brute_hops(rows, source):
    races = defaultdict(set)
    of_driver = defaultdict(set)
    for race, driver, _, _ in rows:
        races[race].add(driver)
        of_driver[driver].add(race)
    if source not in of_driver:
        return {}
    hops = {source: 0}
    queue = deque([source])
    while queue:
        d = queue.popleft()
        for race in of_driver[d]:
            for other in races[race]:
                if other not in hops:
                    hops[other] = hops[d] + 1
                    queue.append(other)
    return hops


@pytest.mark.parametrize("name,source", [("sf0.01", 1), ("odd", 1), ("odd", -5)])
def test_hops_match_bfs(spark, name, source):
    d = data_dir(name)
    rows = duck(d).execute(
        "SELECT raceId, driverId, NULL, NULL FROM results "
        "WHERE raceId IS NOT NULL AND driverId IS NOT NULL"
    ).fetchall()
    got = {r.driver_id: r.hops for r in networks.hops_from_driver_job(spark, d, source).collect()}
    assert got == brute_hops(rows, source)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_distinct_estimates_within_bounds(spark, name):
    d = data_dir(name)
    exact = dict(duck(d).execute(estimates.DISTINCT_DRIVERS_PER_SEASON_SQL).fetchall())
    got = {
        r.race_year: r.drivers_estimate
        for r in estimates.approx_distinct_drivers_per_season_job(spark, d).collect()
    }
    assert set(got) == set(exact)
    for year, n in exact.items():
        if n <= 100:
            assert got[year] == n
        else:
            assert abs(got[year] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    values = defaultdict(list)
    for race, ms in duck(d).execute(estimates.TIMED_LAPS_SQL).fetchall():
        values[race].append(ms)
    rows = estimates.approx_lap_time_quantiles_job(spark, d).collect()
    assert {r.race_id for r in rows} == set(values)
    for r in rows:
        v = np.array(values[r.race_id])
        assert r.n == len(v)
        for q, got in ((0.5, r.p50_ms), (0.9, r.p90_ms)):
            assert (v < got).sum() <= (q + 0.01) * len(v)
            assert (v <= got).sum() >= (q - 0.01) * len(v)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_heavy_hitters(spark, name):
    d = data_dir(name)
    exact = {r[0]: (r[1], r[2]) for r in duck(d).execute(estimates.DRIVER_LAP_SHARES_SQL).fetchall()}
    total = sum(n for n, _ in exact.values())
    got = {r.driver_id: r for r in estimates.heavy_hitter_drivers_job(spark, d).collect()}
    for driver, (n, share) in exact.items():
        if share >= 0.01:
            assert driver in got
        if share < 0.009:
            assert driver not in got
    for driver, r in got.items():
        assert abs(r.rows_estimate - exact[driver][0]) <= 0.001 * total
        assert r.share_estimate == pytest.approx(r.rows_estimate / total)
