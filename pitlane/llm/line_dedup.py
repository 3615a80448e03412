"""Dropping lines that many documents repeat, by hash and without moving text.

Only line hashes are shuffled. Spark combines the occurrences of a hash before
the shuffle, so a line found in a third of all documents costs no task more
than others. What comes back to a document is a bitmap of its dropped lines,
kept as an array of 64-bit words for the lines up to the last dropped one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import read_table, saved

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hash(line: Column, min_length: int = MIN_LENGTH) -> Column:
    """Hash of a line without outer white space and with A-Z in lower case; null if it's short."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(key) == F.char_length(key)
    # lower() would also change letters beyond A-Z, and translate() is slow.
    folded = F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))
    return F.when(F.char_length(key) >= min_length, F.xxhash64(folded))


def dropped_line_bitmaps(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """(id, version, dropped) for each document that loses lines.

    A line found in at least ``min_documents`` rows stays only in the one with
    the largest id. ``version`` is the hash of the text, which tells apart rows
    that share an id. Bit i of ``dropped`` (array of long, 64 lines each) stands
    for line i. Rows without an id count as before all others.
    """
    text = F.col(text_col)
    hashed = saved(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text).alias("version"),
            F.transform(text_lines(text), lambda line: line_hash(line, min_length)).alias("hashes"),
        ),
        "line-hashes",
    )
    # Written first, since Spark splits a hot key only where both sides of a join come as they are.
    repeated = saved(
        hashed.select("id", F.explode(F.array_distinct("hashes")).alias("hash"))
        .where("hash is not null")
        .groupBy("hash")
        .agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= min_documents),
        "repeated-lines",
    )
    lines = hashed.select("id", "version", F.posexplode("hashes").alias("line", "hash"))
    surplus = lines.where("hash is not null").join(repeated, "hash").where("not id <=> keeper")
    words = surplus.groupBy("id", "version", F.expr("line div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("bits")
    )
    by_word = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    bitmaps = words.groupBy("id", "version").agg(by_word.alias("words"), F.max("word").alias("last"))
    dense = F.transform(
        F.sequence(F.lit(0), F.col("last")), lambda i: F.coalesce(F.col("words")[i], F.lit(0))
    )
    return bitmaps.select("id", "version", dense.alias("dropped"))


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings
) -> DataFrame:
    """(document, n_lines, n_dropped, kept_text) for each row of ``docs``.

    ``document`` is a struct of all columns of the row; ``kept_text`` has its
    remaining lines, and is empty for a null text. Rows that repeat an id and text are
    all returned, with the same lines. A text may have any number of lines of any length.
    """
    bitmaps = dropped_line_bitmaps(docs, id_col, text_col, **settings)
    rows = docs.select(
        F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("document"),
        F.col(id_col).alias("doc"),
        F.xxhash64(text_col).alias("doc_version"),
    )
    same = rows["doc"].eqNullSafe(bitmaps["id"]) & (rows["doc_version"] == bitmaps["version"])
    text = F.col("document")[text_col]
    lines = text_lines(text)

    def stays(_line: Column, i: Column) -> Column:
        bits = F.get("dropped", F.floor(i / 64).cast("int"))
        return F.coalesce(F.getbit(bits, i % 64), F.lit(0)) == 0

    kept = F.when(F.col("dropped").isNull(), F.coalesce(text, F.lit(""))).otherwise(
        F.array_join(F.filter(lines, stays), "\n")
    )
    dropped = F.aggregate("dropped", F.lit(0), lambda n, bits: n + F.bit_count(bits))
    return rows.join(bitmaps, same, "left").select(
        "document",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).cast("long").alias("n_dropped"),
        kept.alias("kept_text"),
    )


def line_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines dropped from every document, and the digest of the text that stays."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )
