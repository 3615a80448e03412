"""What each stage of the corpus pipeline does to planted documents, and what it leaves alone."""

import random

import pytest

import corpus_pipeline
from pitlane.llm.tables import saved

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, document string, kept string"
NOTICE = "This notice stands on many pages."
PASSAGE = "which of these twelve words in a row belongs to the benchmark"


def own_text(doc: int, words: int = 80) -> str:
    rng = random.Random(doc)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(words))


def planted() -> dict:
    texts = {doc: own_text(doc) for doc in range(20)}
    texts |= {doc: f"{own_text(doc)}\n{NOTICE}" for doc in (20, 21, 22)}
    texts |= {30: own_text(5), 31: own_text(6) + " "}
    texts[40] = f"{own_text(40)} {PASSAGE} {own_text(41)}"
    return texts | {50: "too short", 51: None, 52: "", 53: "again and again " * 40}


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The documents before the first stage and after each one, by name."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(doc, text, "en", f"host{doc % 3}", len(text or ""), "x", None) for doc, text in planted().items()]
    # A repeated row, and one without an id, language, host or length.
    rows += [rows[7], (None, own_text(99), None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    after = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = after[name] = saved(stage(spark, docs, folder), f"test-{name}")
    return after


def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_columns_stay_until_the_last_stage(stages):
    *earlier, _ = corpus_pipeline.STAGES
    assert all(stages[name].columns == stages["input"].columns for name, _ in earlier)


def test_bad_documents_go(stages):
    want = {doc: text for doc, text in planted().items() if doc < 50} | {None: own_text(99)}
    assert texts(stages["quality"]) == want
    assert stages["quality"].count() == len(want) + 1


def test_repeated_lines_stay_once(stages):
    before, after = texts(stages["quality"]), texts(stages["lines"])
    changed = {doc: text for doc, text in after.items() if text != before[doc]}
    assert changed == {20: own_text(20), 21: own_text(21)}
    assert all(r.n_chars == len(r.text) for r in stages["lines"].where("doc_id is not null").collect())


def test_one_of_each_group_stays(stages):
    before, after = texts(stages["lines"]), texts(stages["near_duplicates"])
    assert before.keys() - after.keys() == {30, 31}
    assert after.items() <= before.items()


def test_benchmark_passages_go(stages):
    before, after = texts(stages["near_duplicates"]), texts(stages["decontamination"])
    assert {doc for doc in before if after.get(doc) != before[doc]} == {40}
    assert after[40].split() == [*own_text(40).split(), *own_text(41).split()]


def test_all_that_stays_is_packed(stages):
    packed = stages["packing"].where("start = 0").collect()
    kept = [r.doc_id for r in stages["decontamination"].collect()]
    assert sorted((r.doc_id for r in packed), key=str) == sorted(kept, key=str)


def test_no_documents(spark, stages, tmp_path):
    stages["input"].limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
