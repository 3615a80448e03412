"""Finding credentials in text versions that no earlier run has scanned.

A ledger lists each distinct text by its SHA-256 digest, with the rule versions
it was scanned with and what they found. A run scans only pairs of text and rule
version that the ledger lacks, appends them, and joins the findings to every
row that holds the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import read_table, saved
from pitlane.session import new_work_dir


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    ``version`` must change with the rest, so that known texts are scanned again.
    """

    name: str
    version: int
    pattern: str
    least: int
    group: int = 0


RULES = (
    Rule(
        "assign", 1,
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12, 2,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 18),
    Rule("hex", 1, r"[0-9a-f]+", 16),
)

LEDGER = "blob string, scanned array<string>, findings array<struct<rule: string, start: int, end: int>>"
_FINDINGS = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _label(rule: Rule) -> str:
    return f"{rule.name}@{rule.version}"


def find_secrets(text: str, rules: list[Rule]) -> list[dict]:
    """Findings in characters (end exclusive), by start and then in the order of the rules."""
    found = []
    for order, rule in enumerate(rules):
        for match in re.finditer(rule.pattern, text):
            if match.end(rule.group) - match.start(rule.group) >= rule.least:
                found.append((match.start(), order, match.end(), _label(rule)))
    return [{"rule": label, "start": start, "end": end} for start, _, end, label in sorted(found)]


def _scan(rules: tuple[Rule, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, missing in zip(batch.column("text"), batch.column("missing").to_pylist()):
                due = [rule for rule in rules if _label(rule) in missing]
                found.append(find_secrets(text.as_py() or "", due))
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), batch.column("missing"), pa.array(found, _FINDINGS)],
                ["blob", "scanned", "findings"],
            )

    return run


def scan_unseen(docs: DataFrame, text_col: str, ledger_path: str, rules: tuple[Rule, ...]) -> None:
    """Appends to the ledger what it lacks about the texts of ``docs``."""
    spark = docs.sparkSession
    # Creates the ledger on the first run.
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_path)
    known = (
        spark.read.schema(LEDGER).parquet(ledger_path)
        .select("blob", F.explode("scanned").alias("label"))
        .groupBy("blob").agg(F.collect_set("label").alias("labels"))
    )
    labels = F.array(*(F.lit(_label(rule)) for rule in rules))
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = docs.select(F.sha2(text, 256).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    missing = F.array_except(labels, F.coalesce("labels", F.array().cast("array<string>")))
    due = blobs.join(known, "blob", "left").select("blob", "text", missing.alias("missing"))
    due.where(F.size("missing") > 0).mapInArrow(_scan(rules), LEDGER).write.mode("append").parquet(
        ledger_path
    )


def scan_secrets(
    docs: DataFrame,
    ledger_path: str,
    text_col: str = "text",
    carry: list[str] | None = None,
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """(document, blob, findings) for each row of ``docs``, through the ledger at ``ledger_path``.

    ``document`` is a struct of the columns in ``carry`` (all but the text by
    default). ``findings`` (rule, start, end) are sorted by start and then in the
    order of ``rules``. A null text counts as empty. Repeated rows are all returned, though
    their text is scanned once, and whole, however long. One run may write to a
    ledger at a time.
    """
    scan_unseen(docs, text_col, ledger_path, rules)
    labels = [_label(rule) for rule in rules]
    order = F.create_map(*(F.lit(x) for pair in zip(labels, range(len(rules))) for x in pair))
    ledger = docs.sparkSession.read.schema(LEDGER).parquet(ledger_path).groupBy("blob").agg(
        F.flatten(F.collect_list("findings")).alias("findings")
    )
    # Written first, so that Spark can split the join where many rows hold one text.
    ledger = saved(ledger, "text-findings")
    current = F.filter("findings", lambda f: f["rule"].isin(labels))
    findings = F.array_sort(F.transform(current, lambda f: F.struct(
        f["start"].alias("start"),
        order[f["rule"]].alias("order"),
        f["end"].alias("end"),
        F.split_part(f["rule"], F.lit("@"), F.lit(1)).alias("rule"),
    )))
    rest = carry or [name for name in docs.columns if name != text_col]
    columns = [F.col(f"`{name}`") for name in rest] or [F.lit(None).cast("int").alias("none")]
    blob = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    paths = docs.select(F.struct(*columns).alias("document"), blob.alias("blob"))
    return paths.join(ledger, "blob").select("document", "blob", findings.alias("findings"))


def spans_text(findings: Column) -> Column:
    """Findings as rule:start:end, comma-joined."""
    parts = F.transform(findings, lambda f: F.concat_ws(":", f["rule"], f["start"], f["end"]))
    return F.array_join(parts, ",")


def secret_scan_job(
    spark: SparkSession, source_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Credentials in every document; without ``ledger_path`` a new ledger is started."""
    ledger_path = ledger_path or new_work_dir(spark, "secret-ledger")
    found = scan_secrets(read_table(spark, source_dir, "documents"), ledger_path, carry=["doc_id"])
    rules = F.transform("findings", lambda f: f["rule"])
    counts = (
        (F.size(rules) - F.size(F.array_remove(rules, rule.name))).cast("long").alias(f"n_{rule.name}")
        for rule in RULES
    )
    spans = spans_text(F.col("findings"))
    return found.select(
        "document.doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")
    )
