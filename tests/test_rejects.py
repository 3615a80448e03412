"""JSON Lines are loaded whole or set aside as they came."""

from pyspark.sql import functions as F

from pitlane.plans.ingest import Tables
from pitlane.plans.rejects import load_results_with_rejects, parse_lines
from pitlane.sources import schemas
from tests.helpers import data_dir

# Lines made up for the test.
GOOD = ['{"resultId":1,"points":1.5,"time":null}', ' {"laps":7} ', "{}", '{"other":[1],"points":2}', '{"time":"]}"}']
BAD = [
    '{"resultId":1,"poi', '{"laps":"unknown"}', '{"laps":1.5}', '{"laps":99999999999}', '{"laps":1} x', '{"laps":1}{"laps":2}',
    '{"laps":1},{"laps":2}', '{"laps":1}] x', '[{"laps":1}]', "5", "null", "", "text", '{"laps":1,}',
]


def test_lines(spark):
    lines = spark.createDataFrame([(line,) for line in GOOD + BAD], "value string")
    got = {r.line: r.record for r in parse_lines(lines, schemas.RESULTS).collect()}
    assert {line for line, record in got.items() if record is None} == set(BAD)
    assert got[GOOD[0]].points == 1.5 and got[GOOD[1]].laps == 7 and got[GOOD[4]].time == "]}"


def test_loaded_and_rejected_lines_are_all_lines(spark, tmp_path):
    raw = Tables.from_parquet(spark, data_dir("sf0.001")).raw("results")
    cut = F.when(F.col("resultId") % 9 == 0, F.lit(20)).otherwise(F.lit(10_000))
    text = F.substring(F.to_json(F.struct("*")), F.lit(1), cut)
    raw.select(text).write.text(str(tmp_path / "lines"))
    loaded, rejects = load_results_with_rejects(spark, str(tmp_path / "lines"), str(tmp_path / "lake"))
    assert rejects.count() == raw.where("resultId % 9 = 0").count() > 0
    assert loaded.count() + rejects.count() == raw.count()
    assert rejects.where("char_length(line) <> 20").isEmpty()
