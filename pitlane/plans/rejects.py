"""Loading JSON Lines with the lines that can't be read set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pitlane.plans.ingest import DATASETS
from pitlane.plans.refresh import load_results
from pitlane.sources.readers import read_parquet
from pitlane.sources.sinks import write_parquet

_BAD = "_unread"


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """(line, record) for each row of ``lines`` (column ``value``); ``record`` is null if the line is bad.

    A good line is one whole JSON object whose values fit the schema. Missing and null
    values fit any column, and every value can be read as text. Empty lines are bad.
    """
    line = F.col("value")
    record = F.from_json(
        line, StructType([*schema, StructField(_BAD, StringType())]), {"columnNameOfCorruptRecord": _BAD}
    )
    # The parser stops at the end of an object. As the first of two list elements,
    # a line with more than one object in it stands out.
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit(",0]")))
    whole = F.coalesce(F.size(listed.try_cast("array<variant>")) == 2, F.lit(False))
    fields = F.struct(*(F.col("parsed")[name].alias(name) for name in schema.names))
    return lines.select(line.alias("line"), record.alias("parsed"), whole.alias("whole")).select(
        "line", F.when(F.col("whole") & F.col("parsed")[_BAD].isNull(), fields).alias("record")
    )


def load_results_with_rejects(spark: SparkSession, path: str, root: str, label: str = "") -> tuple[DataFrame, DataFrame]:
    """Load the result lines at ``path`` into processed results under ``root``.

    Returns that table and the rejected lines (``line``), which are kept as they came
    under ``rejects/results`` in ``root``. Together they hold every line.
    """
    parsed = parse_lines(spark.read.text(path), DATASETS["results"].schema)
    rejects = f"{root.rstrip('/')}/rejects/results"
    write_parquet(parsed.where("record is null").select("line"), rejects)
    loaded = load_results(parsed.where("record is not null").select("record.*"), root, label)
    return loaded, read_parquet(spark, rejects, "line string")
