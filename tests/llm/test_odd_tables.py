"""Every document operator on a table with odd rows, a very long text and clashing column names."""

import random

import pytest

from pitlane.llm import (
    decontamination,
    lexical_search,
    line_dedup,
    near_duplicates,
    packing,
    quality_rules,
    repeated_text,
    secret_scan,
    surrogates,
)
from pitlane.session import new_work_dir
from tests.llm.samples import WORDS

# Names that the operators use for columns of their own, and one that needs quoting.
EXTRA = (
    "document id hash version dropped kept host measures words block blob findings found label fingerprint "
    "component component_id value kind entities replaced row position a.b"
).split()
SCHEMA = "doc_id long, text string, source string, " + ", ".join(f"`{name}` string" for name in EXTRA)


def table_rows():
    rng = random.Random(1)
    # One text of about 2 MB, nearly all of it in a single line.
    long_text = "first line\n" + " ".join(rng.choice(WORDS) + str(rng.randrange(999)) for _ in range(250_000))
    texts = [(1, long_text), (2, "a b c"), (2, "a b c"), (2, "another text"), (3, None), (None, "no id"), (None, None), (4, "")]
    rows = [(doc, text, "host", *EXTRA) for doc, text in texts]
    return [*rows, (5, "only an id and a text", None, *[None] * len(EXTRA)), (None,) * (3 + len(EXTRA))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(table_rows(), SCHEMA)


def benchmark(docs):
    return docs.where("doc_id = 2").selectExpr("doc_id item_id", "text", "id", "document")


WHOLE_ROWS = {
    "decontamination": lambda docs: decontamination.find_contamination(docs, benchmark(docs), carry=docs.columns),
    "lines": line_dedup.drop_repeated_lines,
    "quality": quality_rules.judge_documents,
    "secrets": lambda docs: secret_scan.scan_secrets(docs, new_work_dir(docs.sparkSession, "ledger"), carry=docs.columns),
    "surrogates": lambda docs: surrogates.replace_personal_data(docs, b"key", carry=docs.columns),
}


@pytest.mark.parametrize("name", WHOLE_ROWS)
def test_rows_come_back_whole(docs, name):
    got = WHOLE_ROWS[name](docs).select("document").collect()
    assert sorted(map(repr, (tuple(r.document) for r in got))) == sorted(map(repr, table_rows()))
    assert WHOLE_ROWS[name](docs.limit(0)).count() == 0


def test_texts_without_benchmark_passages_stay(docs):
    clean = decontamination.remove_contamination(docs, benchmark(docs).limit(0))
    assert sorted(map(repr, map(tuple, clean.collect()))) == sorted(map(repr, table_rows()))


@pytest.mark.parametrize("operator, id_col", [
    (repeated_text.remove_repeated_strings, "id"), (near_duplicates.near_duplicate_groups, "doc_id"),
])
def test_one_row_for_each_document(docs, operator, id_col):
    got = [r[0] for r in operator(docs).select(id_col).collect()]
    assert sorted(got, key=str) == sorted((row[0] for row in table_rows()), key=str)


def test_columns_stay_without_near_duplicates(docs):
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {1, 2, 5}


def test_every_document_is_packed(docs):
    pieces = packing.pack_to_table(docs).where("start = 0")
    got = [r.doc_id for r in pieces.collect()]
    assert sorted(got, key=str) == sorted((row[0] for row in table_rows()), key=str)


def test_search_finds_rows_that_share_an_id(docs):
    found = lexical_search.search(docs, benchmark(docs)).collect()
    assert {r.item_id for r in found} == {2} and 2 in {r.doc_id for r in found}
