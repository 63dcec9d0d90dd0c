"""The corpus pipeline, stage by stage, on made-up documents and on the sample tables."""

from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline
from sessionlens.llm.tables import stored
from sessionlens.sources.tables import read_table


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_stages(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, data_dir), "stage")
        if name != "encoding":
            assert docs.schema == before.schema
        assert 0.4 * before.count() < docs.count() <= before.count()
    texts = {hashlib.sha256((r["text"] or "").encode()).hexdigest() for r in before.select("text").collect()}
    assert {r["decoded_sha256"] for r in docs.collect()} == texts


def test_each_kind_of_unwanted_document_goes(spark, small_dir, tmp_path):
    stages = dict(corpus_pipeline.STAGES)
    # Made-up documents: two near copies and a line that all of them share.
    long = " ".join(f"word{i}" for i in range(200))
    texts = [f"{long} end", f"{long} ending", None, *[f"own text {i} of some words\nCookie notice" for i in range(10)]]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    cleaned = {r["doc_id"]: (r["text"], r["n_chars"]) for r in stages["line dedup"](spark, docs, small_dir).collect()}
    assert cleaned[3] == ("own text 0 of some words", 24) and cleaned[2] == ("", 0) and cleaned[0][0] == texts[0]
    assert {r["doc_id"] for r in stages["near dedup"](spark, docs, small_dir).collect()} == set(range(13)) - {1}
    item = read_table(spark, small_dir, "benchmark").where("length(text) > 60").first()["text"]
    leaked = spark.createDataFrame([(1, f"Before it. {item} After it."), (2, long)], "doc_id long, text string")
    assert [r["doc_id"] for r in stages["decontamination"](spark, leaked, small_dir).collect()] == [2]


def test_empty_table(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small_dir), "stage")
    assert docs.count() == 0
