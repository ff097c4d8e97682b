"""The corpus pipeline from end to end, on made-up documents."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SHARED = "This made-up line stands in a good many documents"
SCHEMA = "doc_id long, text string, source string, n_chars long, other string, id int"


def made_up_documents():
    random = np.random.default_rng(11)
    words = [f"{a}{b}" for a in ("sun", "tree", "rain", "stone", "bird", "lake") for b in ("", "s", "ing", "less", "like", "wards")]
    text = lambda: " ".join(random.choice(words, 90))
    passage = " ".join(f"passage{k}" for k in range(14))
    texts = {k: text() for k in range(30)}
    texts |= {k: f"{text()}\n{SHARED}" for k in range(30, 36)}
    texts |= {40: texts[3], 41: texts[4] + " more", 42: f"{text()} {passage} {text()}", 43: "too short", 44: "", 45: None}
    rows = [(k, t, f"host{k % 3}", len(t or ""), "x", k) for k, t in texts.items()]
    return [*rows, (None, text(), None, None, None, None)], passage


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows, passage = made_up_documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", passage), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_removes_what_it_should(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed = {"quality rules": {43, 44, 45}, "repeated lines": set(), "near duplicates": {40, 41}, "benchmark passages": {42}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r["doc_id"] for r in docs.collect()}
        docs = corpus_pipeline.stored(stage(spark, docs, data_dir))
        assert docs.columns == [field.split()[0] for field in SCHEMA.split(", ")]
        assert before - {r["doc_id"] for r in docs.collect()} == removed[name], name
    rows = {r["doc_id"]: r for r in docs.collect()}
    assert [k for k, r in rows.items() if SHARED in r["text"]] == [35]
    assert all(r["n_chars"] == len(r["text"]) for r in rows.values())


def test_documents_without_any_line_of_their_own_go(spark):
    rows = [(k, SHARED + "\n \n" + SHARED, len(SHARED)) for k in range(5)] + [(9, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    assert {r["doc_id"] for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()} == {4, 9}


def test_all_remaining_documents_are_packed(spark, data_dir):
    packed = corpus_pipeline.run(spark, data_dir).collect()
    assert {r["doc_id"] for r in packed} == {None, *range(36)}
    assert sum(r["length"] for r in packed) <= 4096 * len({r["sequence_id"] for r in packed})


def test_every_stage_takes_an_empty_table(spark, data_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir).collect() == []
