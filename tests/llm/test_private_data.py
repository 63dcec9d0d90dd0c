"""Personal data against the rules applied with plain Python."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from sessionlens.llm.private_data import private_data, private_spans, redact

PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def _valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def base(text):
    spans = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(PATTERNS) for m in re.finditer(p, text or "") if _valid(k, m[0])]
    return [f"{k}:{s}:{e}" for s, _, e, k in sorted(spans)]


# Made-up personal data and near misses.
TEXTS = [
    None, "", "a@b.com_x@c.org, x@y@z.co é\U0001f9ff q.w+e%r@t-u.v.w.", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.255 1.2.3", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "+1 (803) 555-5351. +49 30 1234567 +123 +1 ((((((", 'token = "b7852d4e73166f43a80132626729b5fa5141a7a6"', "call 803-555-5351", "a" * 200_000, "a." * 50_000 + "@", "x@" + "a." * 50_000 + "b",
    "1." * 40_000, "12 " * 3000, "+1 " + "(" * 100_000, "0" * 100_000,
]


def test_base_spans_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string, row int")
    rows = private_spans(docs).collect()
    assert {r["doc_id"]: r["base"] for r in rows} == {i: ",".join(base(t)) for i, t in enumerate(TEXTS)}
    assert private_spans(docs.limit(0)).count() == 0


def test_redaction(spark):
    # Made-up addresses; two rows have no id and two share one.
    texts = [(1, "é me@b.org!"), (2, None), (3, "clean"), (None, "x@y.example z"), (None, "no data"), (4, "a@b.example"), (4, "to ab@c.example"), (4, "a@b.example")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    expected = [(1, "é ********!"), (2, ""), (3, "clean"), (None, "*********** z"), (None, "no data"), (4, "*" * 11), (4, "to " + "*" * 12), (4, "*" * 11)]
    assert sorted(map(repr, map(tuple, redact(docs, private_spans(docs)).collect()))) == sorted(map(repr, expected))


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_job_over_the_samples(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(data_dir, "documents.parquet")).collect()}
    added = 0
    for r in private_data(spark, data_dir).collect():
        expected = base(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [r[f"n_{k}"] for k, _ in PATTERNS] == [sum(x.startswith(k) for x in expected) for k, _ in PATTERNS]
        spans = r["spans"].split(",") if r["spans"] else []
        assert set(expected) <= set(spans)
        added += len(spans) - len(expected)
    print("added spans", added)
