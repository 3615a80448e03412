"""One very common text, line or name is dealt to several tasks."""

import re

import pytest

from pitlane.llm.line_dedup import dropped_line_bitmaps
from pitlane.llm.near_duplicates import near_duplicate_groups
from pitlane.llm.secret_scan import scan_secrets
from pitlane.llm.surrogates import replace_personal_data
from pitlane.llm.web_archive import read_archives, write_archives
from pitlane.session import new_work_dir

SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def small_partitions(spark):
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def split_joins(df) -> int:
    """Runs ``df`` and counts its joins with split partitions."""
    df.collect()
    return len(re.findall(r"Join\(skew=true\)", df._jdf.queryExecution().executedPlan().toString()))


def texts(spark, common, rows=6000):
    """Made-up documents in several files, half of which are one text."""
    docs = [(i, common if i % 2 else f"text number {i} about {i * 7919 % 1000}") for i in range(rows)]
    path = new_work_dir(spark, "hot-texts")
    spark.createDataFrame(docs, "doc_id long, text string").repartition(12).write.parquet(path)
    return spark.read.parquet(path)


def test_common_line(spark, small_partitions):
    assert split_joins(dropped_line_bitmaps(texts(spark, "a line that very many documents hold")))


def test_common_text_with_a_secret(spark, small_partitions):
    docs = texts(spark, "password = made-up-for-the-test")
    assert split_joins(scan_secrets(docs, new_work_dir(spark, "ledger"), carry=["doc_id"]))


def test_common_text_with_a_name(spark, small_partitions):
    assert split_joins(replace_personal_data(texts(spark, "Mr John Smith left"), b"key", carry=["doc_id"]))


def test_common_fingerprint(spark, small_partitions):
    assert split_joins(near_duplicate_groups(texts(spark, "the same few words again")))


def test_archives_are_read_by_many_tasks(spark):
    pages = spark.createDataFrame([(i, f"http://a/{i}", f"page {i} " * 50) for i in range(400)], "page_id long, url string, html string")
    records = read_archives(write_archives(pages, new_work_dir(spark, "archives")), split_bytes=2000)
    assert records.rdd.getNumPartitions() > 8 and records.count() == 400
