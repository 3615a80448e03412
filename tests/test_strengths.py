"""Driver strengths against a dense solution, and their independence of order and repeats."""

import numpy as np
import pytest

from pitlane.plans.strengths import as_vectors, driver_strengths

SCHEMA = "result_id long, race_id long, race_year int, driver_id long, constructor_id long, position_order int"


def season_rows(races=40, drivers=9, seed=3):
    """Made-up results in which a lower driver id tends to finish ahead; teams change each year."""
    rng = np.random.default_rng(seed)
    rows = []
    for race in range(races):
        year = 2000 + race // 8
        starters = rng.choice(drivers, 6, replace=False)
        order = sorted(starters, key=lambda d: d + rng.normal(0, 3))
        rows += [
            (race * 100 + place, race, year, int(d), int(d + year) % 4, place + 1)
            for place, d in enumerate(order)
        ]
    return rows


def dense_strengths(rows):
    """Newton's method on all pairs of each race."""
    names = sorted({("driver", r[3]) for r in rows} | {("car", r[2], r[4]) for r in rows}, key=str)
    at = {name: i for i, name in enumerate(names)}
    differences = []
    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[5] < b[5]:
                x = np.zeros(len(names))
                for row, sign in ((a, 1), (b, -1)):
                    x[at["driver", row[3]]] += sign
                    x[at["car", row[2], row[4]]] += sign
                differences.append(x)
    x, logs = np.array(differences), np.zeros(len(names))
    for _ in range(30):
        behind = 1 / (1 + np.exp(x @ logs))
        gradient = x.T @ behind - logs
        logs += np.linalg.solve((x.T * (behind * (1 - behind))) @ x + np.eye(len(names)), gradient)
    return {name[1]: np.exp(logs[i]) for name, i in at.items() if name[0] == "driver"}


def strengths(spark, rows):
    return {r.driver_id: r for r in driver_strengths(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_strengths_equal_a_dense_solution(spark):
    rows = season_rows()
    # Two drivers share the last place of the first race; one driver has a second, worse entry.
    tied = rows[5][:5] + (5,)
    rows = [*rows[:5], tied, *rows[6:]]
    second = (9999, 1, 2000, rows[6][3], 3, 20)
    got, want = strengths(spark, [*rows, second]), dense_strengths(rows)
    assert got.keys() == want.keys()
    assert {d: r.strength for d, r in got.items()} == pytest.approx(want, rel=1e-4)
    assert np.mean([np.log(r.strength) for r in got.values()]) == pytest.approx(0, abs=1e-5)
    assert got[0].races == len({r[1] for r in rows if r[3] == 0})


def test_order_of_races_does_not_matter(spark):
    rows = season_rows(races=16)
    turned = [(r[0], 100 - r[1], *r[2:]) for r in reversed(rows)]
    first, second = strengths(spark, rows), strengths(spark, turned)
    assert {d: r.strength for d, r in first.items()} == pytest.approx(
        {d: r.strength for d, r in second.items()}, rel=1e-4
    )


def test_drivers_without_rivals(spark):
    assert strengths(spark, []) == {}
    alone = strengths(spark, [(1, 1, 2000, 7, 1, 1), (2, 2, 2000, 8, None, None), (3, 2, 2000, None, 1, 1)])
    assert {d: (r.races, r.strength) for d, r in alone.items()} == {7: (1, 1.0), 8: (1, 1.0)}


def test_meetings_become_vectors_without_python(spark, capsys):
    met = spark.createDataFrame(
        [(0, 5, 1, 4, 1.0, 2.0), (0, 4, 2, 4, 0.0, 1.0)],
        "a_driver int, a_car int, b_driver int, b_car int, label double, times double",
    )
    vectors = as_vectors(met, 6, 3.0)
    got = {r.label: (r.times, r.features.toArray().tolist()) for r in vectors.collect()}
    assert got == {1.0: (2.0, [3, -3, 0, 0, -3, 3]), 0.0: (1.0, [3, 0, -3, 0, 0, 0])}
    vectors.explain()
    assert "Python" not in capsys.readouterr().out
