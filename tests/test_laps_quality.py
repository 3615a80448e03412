"""Lap, pit stop and data-quality jobs against DuckDB reference queries."""

import pytest
from pyspark.sql import functions as F

from pitlane.plans import quality
from tests.helpers import data_dir, duck


def test_every_result_is_clean_or_quarantined(spark):
    d = data_dir("odd")
    clean = quality.clean_results_job(spark, d).select("result_id")
    failed = quality.validate_results_job(spark, d).where(F.col("reason") != "repeated")
    all_ids = duck(d).execute("SELECT count(DISTINCT resultId) FROM results").fetchone()[0]
    covered = clean.union(failed.select("result_id")).distinct().count()
    assert covered == all_ids
    assert clean.join(failed, "result_id").count() == 0


def test_unparsed_race_times_law(spark):
    for r in quality.unparsed_race_times_job(spark, data_dir("odd")).collect():
        assert r.parsed + r.no_time + r.unreadable == r.races


def test_orphan_references_has_eleven_rows(spark):
    assert quality.orphan_references_job(spark, data_dir("sf0.001")).count() == 11
