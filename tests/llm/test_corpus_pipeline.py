"""Every stage of the corpus pipeline on a small table with odd rows."""

import random

import pytest

import corpus_pipeline
from strata_etl.llm import pieces

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, ids string"
# A made-up credential.
SECRET = "password = hunter2hunter2"


def _text(seed, words=60):
    generator = random.Random(seed)
    return " ".join("".join(generator.choices("abcdefgh", k=5)) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    passage = _text(99, 20)
    texts = {
        1: _text(1), 2: _text(1) + " more", 3: _text(3), 4: f"{_text(4)} {passage} {_text(5)}", 5: f"{_text(6)} {SECRET} end",
        6: None, 7: "", 8: "12 ?!", 9: _text(9), 10: _text(9),
    }
    rows = [(i, text, "en" if i % 2 else None, "web", None if text is None else len(text), "old") for i, text in texts.items()]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def _ids(frame):
    return sorted(r["doc_id"] for r in frame.collect())


def test_each_stage_removes_only_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert _ids(stages["language_id"](spark, docs, folder)) == [1, 2, 3, 4, 5, 9, 10]
    unlabelled = docs.selectExpr("doc_id", "text", "string(null) as lang")
    assert _ids(stages["language_id"](spark, unlabelled, folder)) == list(range(1, 11))
    assert _ids(stages["near_duplicates"](spark, docs, folder)) == [1, 3, 4, 5, 6, 7, 8, 9]
    assert _ids(stages["decontamination"](spark, docs, folder)) == [1, 2, 3, 5, 6, 7, 8, 9, 10]
    clean = {r["doc_id"]: r for r in stages["secrets"](spark, docs, folder).collect()}
    assert "hunter2" not in clean[5]["text"] and clean[5]["n_chars"] == len(clean[5]["text"])
    assert all(clean[r["doc_id"]]["text"] == r["text"] for r in docs.collect() if r["doc_id"] != 5)
    for name in ("language_id", "near_duplicates", "decontamination", "secrets"):
        assert stages[name](spark, docs, folder).columns == docs.columns
        assert stages[name](spark, docs.limit(0), folder).count() == 0


def test_the_whole_pipeline_keeps_clean_texts(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    decoded = {r["doc_id"]: r["text"] for r in found.select("doc_id", pieces.decode(found["ids"]).alias("text")).collect()}
    assert decoded.keys() == {1, 3, 5, 9}
    assert (decoded[1], decoded[3], decoded[9]) == (_text(1), _text(3), _text(9))
