"""Fingerprints against edited texts and weighted similarities computed with plain Python."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from sessionlens.llm.fingerprints import document_fingerprints, fingerprints


def _terms(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text.lower()) if w]
    return Counter(zip(words, [*words[1:], None]))


def _likeness(a, b):
    a, b = _terms(a), _terms(b)
    return sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0


def _expected(texts):
    """Edited text and next text of each, in the order of ids."""
    for i, text in enumerate(texts):
        after, half = texts[(i + 1) % len(texts)], len(text) // 2
        yield text, text[: len(text) - half] + after[:half], after


# Made-up texts: NULL, empty, blank, one word, repeats, equal texts, letters beyond one byte, a long one.
TEXTS = [None, "", " \n", "One", "a b a b a b c", "a b a b a b c", "é\U0001f9ff ß x", "w " * 30_000 + "end", "last one here"]


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, block int, edited string")
    rows = {r["doc_id"]: r for r in fingerprints(docs).collect()}
    for i, (text, edited, after) in enumerate(_expected([t or "" for t in TEXTS])):
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for other, near in ((edited, "near_edited"), (after, "near_next")):
            if _likeness(text, other) in (0, 1):
                assert rows[i][near] == _likeness(text, other)
    assert rows[4]["fingerprint"] == rows[5]["fingerprint"] != rows[3]["fingerprint"]
    assert fingerprints(docs.limit(0)).count() == 0


def test_rows_without_or_with_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "c d"), (3, "e f"), (3, "e f")], "doc_id long, text string")
    assert sorted(str(r["doc_id"]) for r in fingerprints(docs).collect()) == ["3", "3", "None", "None"]


def test_a_phrase_that_repeats_often_counts_by_its_weight(spark):
    # Made-up texts: words shared or own, with and without a phrase told thousands of times.
    shared, one, two = (" ".join(f"{kind}{i}" for i in range(300)) for kind in ("s", "a", "b"))
    phrase = "buy it now " * 5000
    pairs = [(phrase + shared, shared), (phrase + one, phrase + two), (phrase + one, "buy it now " * 2500 + one)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(t for pair in pairs for t in pair)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in fingerprints(docs).collect()}
    for i, (a, b) in enumerate(pairs):
        # Four standard errors of 128 samples.
        true = _likeness(a, b)
        assert rows[2 * i]["near_next"] == pytest.approx(true, abs=4 * (true * (1 - true) / 128) ** 0.5)


def test_likeness_follows_weighted_similarity(spark, small_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    rows = {r["doc_id"]: r for r in document_fingerprints(spark, small_dir).collect()}
    assert rows.keys() == texts.keys()
    errors = []
    for doc_id, (text, edited, after) in zip(sorted(texts), _expected([texts[i] for i in sorted(texts)])):
        assert rows[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        errors += [rows[doc_id]["near_edited"] - _likeness(text, edited), rows[doc_id]["near_next"] - _likeness(text, after)]
    assert np.mean(errors) == pytest.approx(0, abs=0.01)
    assert np.mean(np.square(errors)) ** 0.5 < 0.06


def test_texts_are_shuffled_once_and_stay_in_the_jvm(spark, small_dir):
    plan = document_fingerprints(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan
