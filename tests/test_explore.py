"""Filters, the join family and profiles against DuckDB reference queries."""

import pytest

from pitlane.plans import explore
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (explore.circuit_races_inner_job, explore.CIRCUIT_RACES_INNER_SQL),
    (explore.circuit_races_left_job, explore.CIRCUIT_RACES_LEFT_SQL),
    (explore.circuit_races_right_job, explore.CIRCUIT_RACES_RIGHT_SQL),
    (explore.circuit_races_full_job, explore.CIRCUIT_RACES_FULL_SQL),
    (explore.circuits_with_races_job, explore.CIRCUITS_WITH_RACES_SQL),
    (explore.cross_join_cardinality_job, explore.CROSS_JOIN_CARDINALITY_SQL),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_join_family_matches_reference(spark, name, job, sql):
    assert_same_rows(job(spark, data_dir(name)), duck(data_dir(name)), sql)


WITHOUT_STAMPS = [
    (explore.circuits_below_id_job, explore.CIRCUITS_BELOW_ID_SQL),
    (explore.races_in_season_job, explore.RACES_IN_SEASON_SQL),
    (explore.early_season_races_job, explore.EARLY_SEASON_RACES_SQL),
    (explore.races_without_circuit_job, explore.RACES_WITHOUT_CIRCUIT_SQL),
    (explore.race_circuit_pairs_job, explore.RACE_CIRCUIT_PAIRS_SQL),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", WITHOUT_STAMPS, ids=[c[0].__name__ for c in WITHOUT_STAMPS])
def test_values_of_filters_and_joins(spark, name, job, sql):
    df = job(spark, data_dir(name)).drop("data_source", "ingestion_date")
    con = duck(data_dir(name))
    assert df.columns == [column[0] for column in con.execute(sql).description]
    assert df.count() > 0
    assert_same_rows(df, con, sql)


@pytest.mark.parametrize(
    "job", [explore.circuit_races_left_job, explore.circuit_races_full_job,
            explore.circuit_races_right_job]
)
def test_outer_joins_sorted_nulls_first(spark, job):
    rows = job(spark, data_dir("sf0.01")).collect()
    keys = [(r.race_id is not None, r.race_id or 0, r.round is not None, r.round or 0) for r in rows]
    assert keys == sorted(keys)


def test_join_types_give_different_counts(spark):
    d = data_dir("sf0.01")
    counts = {
        how: job(spark, d).count()
        for how, job in [
            ("left", explore.circuit_races_left_job),
            ("right", explore.circuit_races_right_job),
            ("full", explore.circuit_races_full_job),
            ("semi", explore.circuits_with_races_job),
            ("anti", explore.races_without_circuit_job),
        ]
    }
    assert len(set(counts.values())) == len(counts)


def test_pairs_equal_product(spark):
    d = data_dir("odd")
    row = explore.cross_join_cardinality_job(spark, d).first()
    assert row.pair_rows == row.product == row.race_rows * row.circuit_rows
    assert explore.race_circuit_pairs_job(spark, d).count() == row.product


def test_anti_join_keeps_null_circuit(spark):
    d = data_dir("odd")
    races = explore.races_without_circuit_job(spark, d)
    con = duck(d)
    want = con.execute(
        "SELECT count(*) FROM races r WHERE year = 2021 AND NOT EXISTS "
        "(SELECT 1 FROM circuits c WHERE c.circuitId < 70 AND c.circuitId = r.circuitId)"
    ).fetchone()[0]
    assert races.count() == want
    assert "races_name" in races.columns


def test_filters(spark):
    d = data_dir("odd")
    con = duck(d)
    assert explore.races_in_season_job(spark, d).count() == con.execute(
        "SELECT count(*) FROM races WHERE year = 2021").fetchone()[0]
    assert explore.early_season_races_job(spark, d).count() == con.execute(
        "SELECT count(*) FROM races WHERE year = 2021 AND round < 5").fetchone()[0]
    assert explore.circuits_below_id_job(spark, d).count() == con.execute(
        "SELECT count(*) FROM circuits WHERE circuitId < 70").fetchone()[0]
    assert explore.preview_rows_job(spark, d, 5).count() == 5


def test_describe_columns(spark):
    d = data_dir("odd")
    prof = {(r.table_name, r.column_name): r for r in explore.describe_columns_job(spark, d).collect()}
    con = duck(d)
    n, mean, sd, lo, hi = con.execute(
        "SELECT count(alt), avg(alt), stddev_samp(alt), min(alt), max(alt) FROM circuits").fetchone()
    row = prof[("circuits", "alt")]
    assert (row.non_null, row.min_value, row.max_value) == (n, str(lo), str(hi))
    assert row.mean == pytest.approx(mean) and row.stddev == pytest.approx(sd)
    assert prof[("races", "name")].mean is None
    assert len(prof) == 17


def test_preview_any_table(spark):
    d = data_dir("sf0.001")
    assert explore.preview_rows_job(spark, d, 3, "drivers").count() == 3
    assert explore.preview_rows_job(spark, d, 10**6).count() == duck(d).execute(
        "SELECT count(*) FROM races").fetchone()[0]
