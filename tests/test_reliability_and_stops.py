"""Retirement reasons and the places that pit stops cost, against DuckDB."""

import pytest

from pitlane.plans import seasons
from tests.helpers import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_retirement_reasons(spark, folder):
    source = data_dir(folder)
    con = duck(source)
    con.execute(f"CREATE VIEW status AS SELECT * FROM read_parquet('{source}/status.parquet')")
    got = seasons.constructor_reliability_by_status_job(spark, source)
    assert_same_rows(got, con, seasons.CONSTRUCTOR_RELIABILITY_SQL)
