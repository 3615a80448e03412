"""Near-duplicate vectors against a cosine for every pair."""

import numpy as np
import pytest

from pitlane.llm import embedding_duplicates as dup

SCHEMA = "vec_id long, embedding array<float>, label int, cells string"


def clusters(rng, size, groups, members, spread):
    """Vectors around random centres, some of them close enough to link."""
    for _ in range(groups):
        centre = rng.normal(size=size) / np.sqrt(size)
        for _ in range(members):
            yield (centre + rng.normal(size=size) * rng.uniform(0, spread) / np.sqrt(size)).astype(np.float32)


def table(seed=0):
    rng = np.random.default_rng(seed)
    vectors = [v.tolist() for v in clusters(rng, 64, 40, 12, 0.2)]
    vectors += [(2 * np.array(vectors[0])).tolist(), vectors[5], vectors[5], vectors[40]]
    vectors += [v.tolist() for v in clusters(rng, 5, 3, 6, 0.2)]
    vectors += [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] + [1.0] * 63]
    vectors += [[1e-30] * 64, [3e38] * 64, [1.0] * 64]
    rows = [(i, v, [0, 0, 0, 1, None][i // 3 % 5], "x") for i, v in enumerate(vectors)]
    return [(i, v, 7 if i >= len(rows) - 9 else label, x) for i, v, label, x in rows]


def linked(rows):
    """Ids that link, by id."""
    good = {}
    for i, v, label, _ in rows:
        v = np.array(v or [0.0], np.float64)
        v = v / (np.abs(v).max() or 1) if np.isfinite(v).all() else np.zeros(1)
        if label is not None and v.any():
            good[i] = label, v / np.linalg.norm(v)
    out = {i: set() for i, *_ in rows}
    for i, (label, v) in good.items():
        out[i] = {
            j for j, (other, w) in good.items()
            if i != j and label == other and len(v) == len(w) and v @ w >= 0.98
        }
    return out


def component(start, links):
    seen, queue = {start}, [start]
    while queue:
        more = links[queue.pop()] - seen
        seen |= more
        queue += more
    return min(seen)


@pytest.mark.parametrize("slice_size", [512, 3])
def test_links_and_groups(spark, monkeypatch, slice_size):
    monkeypatch.setattr(dup, "SLICE", slice_size)
    rows = table()
    links = linked(rows)
    got = {r.vec_id: r for r in dup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    total, found = sum(map(len, links.values())), sum(r.n_links for r in got.values())
    assert total > 1000 and 0.995 * total <= found <= total
    same = sum(got[i].component_id == component(i, links) for i in links)
    assert same >= 0.995 * len(rows)
    assert all(got[i].n_links <= len(own) for i, own in links.items())


def test_recall_of_barely_linked_vectors():
    rng = np.random.default_rng(1)
    one = rng.normal(size=(4000, 64))
    one /= np.linalg.norm(one, axis=1)[:, None]
    aside = rng.normal(size=one.shape)
    aside -= (aside * one).sum(axis=1)[:, None] * one
    other = 0.98 * one + np.sqrt(1 - 0.98**2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    numbers = (dup.cells(v, 0.98, dup.TABLES, dup.VISITS) for v in (one, other))
    met = dup.first_meeting(*numbers) != np.iinfo(np.int64).max
    assert met.mean() > 0.99


def test_nearest_lattice_points():
    """No neighbour of the point found is nearer."""
    places = np.random.default_rng(2).normal(size=(2000, 8)) * 3
    points = dup.nearest_point(places)
    assert (points.sum(axis=1) % 2 == 0).all() and (np.rint(2 * points) == 2 * points).all()
    steps = dup.shortest_points()
    assert len(np.unique(steps, axis=0)) == 240 and ((steps**2).sum(axis=1) == 2).all()
    around = ((places[:, None] - points[:, None] - steps) ** 2).sum(axis=2).min(axis=1)
    assert (((places - points) ** 2).sum(axis=1) <= around + 1e-9).all()


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, [1.0, 0.0], 0, "x")] * 3 + [(2, [1.0, 0.01], 0, "x")]
    got = dup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(1, 3, 1)] * 3 + [(2, 3, 1)]
    assert dup.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
