"""The command-line runner lists jobs and writes a job's result."""

from pitlane import cli
from tests.helpers import data_dir


def test_writes_a_result(spark, tmp_path):
    out = str(tmp_path / "standings")
    assert cli.main(["driver_standings", "--source", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
