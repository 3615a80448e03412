"""Physical plan shape: pushed filters, pruned columns, no Python in the hot path."""

import re

import pytest

from pitlane.plans import explore, quality, standings
from pitlane.plans.ingest import ingest, parquet_layout
from pitlane.sources import readers
from tests.helpers import data_dir


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def tree(text):
    return text.split("\n\n")[0]


def test_bound_filter_is_pushed(spark, capsys):
    text = plan_text(explore.circuits_below_id_job(spark, data_dir("sf0.01")), capsys)
    assert "LessThan(circuitId,70)" in text


@pytest.mark.parametrize(
    "job",
    [standings.driver_standings_job,
     quality.orphan_references_job, standings.teammate_head_to_head_job],
)
def test_no_python_and_no_nested_loops(spark, capsys, job):
    text = tree(plan_text(job(spark, data_dir("sf0.01")), capsys))
    for node in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
                 "CartesianProduct"):
        assert node not in text


def test_foreign_key_checks_read_each_large_table_once(spark, capsys):
    text = plan_text(quality.orphan_references_job(spark, data_dir("sf0.01")), capsys)
    for table in ("results", "qualifying", "pit_stops", "lap_times"):
        assert len(re.findall(rf"Location: .*/{table}\.parquet\]", text)) == 1


def test_loaded_results_are_read_back_without_a_list_of_folders(spark, capsys, tmp_path, monkeypatch):
    monkeypatch.setattr(readers, "disk_folder", lambda spark, path: None)
    raw = parquet_layout(data_dir("sf0.001"))["results"]
    text = plan_text(ingest(spark, "results", raw, str(tmp_path / "processed")), capsys)
    scanned = re.search(r"Scan parquet.*?Output \[\d+\]: \[(.*?)\]\n", text, re.S).group(1)
    assert "file_path#" in scanned and "race_id#" not in scanned
