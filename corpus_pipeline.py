"""A training corpus from raw documents: filtered, deduplicated, decontaminated and packed.

Each stage takes (spark, docs, source_dir) and returns a DataFrame. All but the
last return the columns of ``docs``, with changed texts and fewer rows. Columns that
a stage doesn't need may hold anything, nulls included. No documents give no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.decontamination import remove_contamination
from pitlane.llm.line_dedup import drop_repeated_lines
from pitlane.llm.near_duplicates import drop_near_duplicates
from pitlane.llm.packing import pack_to_table
from pitlane.llm.quality_rules import judge_documents
from pitlane.llm.tables import read_table, saved


def with_text(docs: DataFrame, rows: DataFrame, text: str) -> DataFrame:
    """``rows`` (document, and a column ``text``) with the columns of ``docs`` and the new text."""
    changed = {"text": F.col(text), "n_chars": F.char_length(text).cast("long")}
    return rows.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, or whose host does.

    Null and empty texts fail. Repeated rows stay or go together.
    """
    return judge_documents(docs).where("kept").select("document.*")


def lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops lines that many documents repeat, except from the one with the largest id.

    Rows without an id come before all others.
    """
    return with_text(docs, drop_repeated_lines(docs), "kept_text")


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    Rows that repeat both its id and its text stay with it.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Removes benchmark passages, and documents that mostly consist of them."""
    return remove_contamination(docs, read_table(spark, source_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs the documents, repeated rows included, into training sequences."""
    return pack_to_table(docs)


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``source_dir``; each one's result is written."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs
