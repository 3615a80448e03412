"""Standings, season and qualifying jobs against DuckDB reference queries."""

import pytest

from pitlane.plans import qualifying, seasons, standings
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (standings.driver_standings_job, standings.DRIVER_STANDINGS_SQL),
    (standings.constructor_standings_job, standings.CONSTRUCTOR_STANDINGS_SQL),
    (standings.season_champions_job, standings.SEASON_CHAMPIONS_SQL),
    (standings.standings_after_round_job, standings.STANDINGS_AFTER_ROUND_SQL),
    (standings.race_winners_job, standings.RACE_WINNERS_SQL),
    (standings.driver_career_summary_job, standings.DRIVER_CAREER_SUMMARY_SQL),
    (standings.constructor_points_share_job, standings.CONSTRUCTOR_POINTS_SHARE_SQL),
    (standings.teammate_head_to_head_job, standings.TEAMMATE_HEAD_TO_HEAD_SQL),
    (standings.win_streaks_job, standings.WIN_STREAKS_SQL),
    (standings.points_by_nationality_job, standings.POINTS_BY_NATIONALITY_SQL),
    (standings.youngest_winners_job, standings.YOUNGEST_WINNERS_SQL),
    (seasons.grid_vs_finish_job, seasons.GRID_VS_FINISH_SQL),
    (seasons.dnf_rate_by_constructor_job, seasons.DNF_RATE_BY_CONSTRUCTOR_SQL),
    (seasons.pole_conversion_by_circuit_job, seasons.POLE_CONVERSION_BY_CIRCUIT_SQL),
    (seasons.season_summary_job, seasons.SEASON_SUMMARY_SQL),
    (seasons.circuit_race_counts_job, seasons.CIRCUIT_RACE_COUNTS_SQL),
    (seasons.races_per_country_job, seasons.RACES_PER_COUNTRY_SQL),
    (qualifying.qualifying_best_times_job, qualifying.QUALIFYING_BEST_TIMES_SQL),
    (qualifying.qualifying_vs_race_job, qualifying.QUALIFYING_VS_RACE_SQL),
    (qualifying.grid_penalties_job, qualifying.GRID_PENALTIES_SQL),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, name, job, sql):
    assert_same_rows(job(spark, data_dir(name)), duck(data_dir(name)), sql)


def test_points_share_sums_to_one(spark):
    df = standings.constructor_points_share_job(spark, data_dir("odd"))
    for row in df.groupBy("race_year").agg({"share": "sum", "season_points": "max"}).collect():
        if row["max(season_points)"] > 0:
            assert row["sum(share)"] == pytest.approx(1.0)


def test_every_season_has_a_champion(spark):
    d = data_dir("odd")
    champions = {r.race_year for r in standings.season_champions_job(spark, d).collect()}
    seasons_with_entries = {
        r.race_year for r in standings.driver_standings_job(spark, d).select("race_year").collect()
    }
    assert champions == seasons_with_entries


def test_youngest_winners_keeps_ties(spark):
    df = standings.youngest_winners_job(spark, data_dir("sf0.01"), k=3)
    ages = sorted(r.age_days for r in df.collect())
    assert len(ages) >= 3 and all(a <= ages[2] for a in ages)


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_dominance_matches_reference(spark, name):
    from pitlane.plans import dominance

    d = data_dir(name)
    for job, sql in (
        (dominance.calculated_race_results_job, dominance.CALCULATED_RACE_RESULTS_SQL),
        (dominance.dominant_drivers_job, dominance.DOMINANT_DRIVERS_SQL),
        (dominance.dominant_teams_job, dominance.DOMINANT_TEAMS_SQL),
    ):
        assert_same_rows(job(spark, d), duck(d), sql)


def test_dominance_is_sorted(spark):
    from pitlane.plans import dominance

    avgs = [r.avg_points for r in dominance.dominant_drivers_job(spark, data_dir("sf0.1")).collect()]
    assert avgs and avgs == sorted(avgs, reverse=True)


def test_win_streaks_across_years_and_null_dates(spark):
    # Made-up entries for the test: a streak crossing a year boundary, a NULL
    # date (sorted first) and two entries on one date ordered by race id.
    rows = [
        (1, 10, 1, "2019-11-01", 1), (2, 11, 1, "2019-12-01", 1), (3, 12, 1, "2020-03-01", 1),
        (4, 13, 1, "2020-04-01", 2), (5, 14, 1, "2020-05-01", 1), (6, 15, 1, None, 1),
        (7, 16, 2, "2020-01-01", 1), (8, 17, 2, "2020-01-01", None), (9, 18, 2, "2020-02-01", 1),
    ]
    df = spark.createDataFrame(
        rows, "result_id LONG, race_id LONG, driver_id LONG, race_date_text STRING, position INT"
    )
    got = {r.driver_id: r.longest_streak for r in standings.win_streaks(df).collect()}
    assert got == {1: 4, 2: 1}
