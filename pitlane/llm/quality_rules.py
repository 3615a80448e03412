"""Quality rules for documents, and for the hosts that they come from.

A document fails by its own words. In addition each host's share of failures of
every rule is shrunk towards the share of all hosts: an empirical beta prior,
fitted to how much hosts differ, outweighs the few documents of a small host.
Hosts whose shrunk share is still too high are rejected as a whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.llm.tables import read_table, saved

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# What counts as a failure when a host's documents are looked at together.
HOST_RULES = {
    "too_short": f"n_words < {MIN_WORDS}",
    "repetitive": f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "20 * n_dup_lines > n_words",
}
# Those that also reject a document by itself.
OWN_RULES = ("too_short", "repetitive")
MAX_HOST_FAILURE_RATE = 0.5


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside a run of ``window`` words that the text holds more than once."""
    runs = list(zip(*(words[i:] for i in range(window))))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    covered = end = 0
    for start, run in enumerate(runs):
        if counts[run] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The ``MEASURES`` of a text; all zero for null."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - len(data) + len(data.translate(None, WHITE_SPACE)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([(name, pa.int64()) for name in MEASURES])
    for batch in batches:
        rows = [dict(zip(MEASURES, measure(text.as_py()))) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("document"), batch.column("host"), pa.array(rows, kind)],
            ["document", "host", "measures"],
        )


def failing_hosts(measured: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Hosts of ``measured`` (host, measures) with a shrunk failure rate above ``max_rate``.

    The prior of a rule is the beta distribution whose mean is the failure rate
    of all documents and whose variance is that between hosts, beyond what
    their numbers of documents explain.
    """
    flags = measured.where("host is not null").select("host", "measures.*")
    hosts = flags.groupBy("host").agg(
        F.count("*").alias("n"),
        *(F.count_if(F.expr(rule)).alias(name) for name, rule in HOST_RULES.items()),
    )
    rates = hosts.unpivot(["host", "n"], list(HOST_RULES), "rule", "failed")
    means = rates.groupBy("rule").agg((F.sum("failed") / F.sum("n")).alias("mean"))
    spread = (
        rates.join(means, "rule")
        .groupBy("rule", "mean")
        .agg(
            (F.sum(F.col("n") * F.pow(F.col("failed") / F.col("n") - F.col("mean"), 2)) / F.sum("n"))
            .alias("variance"),
            (F.count("*") / F.sum("n")).alias("noise"),
        )
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("variance") - chance * F.col("noise"), chance / 1e6, F.lit(1e-12))
    prior = spread.select("rule", "mean", F.greatest(chance / between - 1, F.lit(1.0)).alias("weight"))
    shrunk = (F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return rates.join(prior, "rule").where(shrunk > max_rate).select("host").distinct()


def judge_documents(
    docs: DataFrame,
    text_col: str = "text",
    host_col: str = "source",
    carry: list[str] | None = None,
    max_host_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """(document, host, measures, base_failed, kept) for each row of ``docs``.

    ``document`` is a struct of the columns in ``carry`` (all by default).
    ``base_failed`` is the document's own verdict; ``kept`` also needs a host
    that isn't rejected. A null text has no words and so fails. Documents
    without a host are judged alone. Repeated rows count, and are returned,
    each time. A task measures each text whole, however long.
    """
    rows = docs.select(
        F.struct(*(F.col(f"`{name}`") for name in carry or docs.columns)).alias("document"),
        F.col(host_col).alias("host"),
        F.col(text_col).alias("text"),
    )
    measures = T.StructType([T.StructField(name, T.LongType()) for name in MEASURES])
    schema = T.StructType([rows.schema["document"], rows.schema["host"]]).add("measures", measures)
    measured = saved(rows.mapInArrow(_measure, schema), "measures")
    # Written first, so that Spark knows its size and needn't move documents for a short list.
    rejected = saved(failing_hosts(measured, max_host_rate), "rejected-hosts")
    rejected = rejected.withColumn("rejected", F.lit(True))
    failed = " or ".join(f"({HOST_RULES[rule]})" for rule in OWN_RULES)
    judged = measured.join(rejected, "host", "left").select("*", "measures.*").select(
        "document", "host", "measures", F.expr(failed).alias("base_failed"), "rejected"
    )
    kept = ~F.col("base_failed") & F.col("rejected").isNull()
    return judged.withColumn("kept", kept).drop("rejected")


def document_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether to keep it."""
    judged = judge_documents(read_table(spark, source_dir, "documents"), carry=["doc_id"])
    return judged.select("document.doc_id", "measures.*", "base_failed", "kept")
