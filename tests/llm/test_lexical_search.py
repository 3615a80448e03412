"""Ranked search against a score for every pair of document and query."""

import math
import re

import pytest

from pitlane.llm import lexical_search
from tests.llm.samples import SCHEMA, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}
# Queries made up for the test: odd ones, repeated rows, and one that no document answers.
QUERIES = [
    (1, "The RIVER road", 0), (2, "winter tax, über alles 42", 0), (3, None, 0), (4, "", 0),
    (5, "unheard words", 0), (1, "The RIVER road", 0), (None, "light light bread x", 0), (7, "é" * 50 + " end", 0),
]


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def ranked(docs, queries, top):
    words = [(doc, terms(text)) for doc, text, *_ in docs]
    words = [(doc, own) for doc, own in words if own]
    total, length = len(words), sum(len(own) for _, own in words)
    for name, text, *_ in queries:
        scores = []
        weight = {
            t: math.floor(1000 * math.log((2 * total + 2) / (2 * sum(t in own for _, own in words) + 1)))
            for t in set(terms(text))
        }
        for doc, own in words:
            m = 10 + 90 * len(own) * total // length
            parts = ((w, own.count(t)) for t, w in weight.items())
            score = sum(w * (10**9 * tf // (1000 * tf + 8 * m)) for w, tf in parts)
            if score > 0:
                scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scores)[:top], 1):
            yield name, rank, doc, -score


@pytest.mark.parametrize("limits", [(4 << 20, 2048, 1 << 21), (40, 3, 50)])
def test_ranks_and_scores(spark, monkeypatch, limits):
    for name, value in zip(("QUERY_BYTES", "BLOCK_DOCUMENTS", "HELD_POSTINGS"), limits):
        monkeypatch.setattr(lexical_search, name, value)
    docs = documents()
    got = lexical_search.search(
        spark.createDataFrame(docs, SCHEMA),
        spark.createDataFrame(QUERIES, "item_id long, text string, score int"),
    ).collect()
    order = lambda row: (row[0] is None, *((-1 if v is None else v) for v in row))
    want = sorted(ranked(docs, QUERIES, 10), key=order)
    assert len(want) > 40
    assert sorted(map(tuple, got), key=order) == want


def test_search_without_documents_or_queries(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    items = spark.createDataFrame(QUERIES, "item_id long, text string, score int")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
