"""Line dedup against a brute-force version, and an index that changes against one built anew."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from sessionlens.llm.line_dedup import CuckooFilter, LineIndex, line_dedup

SCHEMA = "doc_id long, text string, digest string, shard string"


def _docs(spark, texts, first=0):
    # Columns named like those of the index must not disturb it.
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts, first)], SCHEMA)


def _key(line):
    return line.strip(" \t\n\x0b\x0c\r").encode().lower()


def brute_force(texts, min_docs, min_chars=1):
    seen = Counter(k for t in texts for k in {_key(x) for x in (t or "").split("\n")})
    out = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(_key(x).decode()) < min_chars or seen[_key(x)] < min_docs]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def _rows(df):
    return {r["doc"]["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in df.collect()}


# Made-up texts: NULL, empty, blank lines, edges, cases, non-ASCII letters, a repeat within one text, a long one.
TEXTS = [
    None, "", "\n", " Shared line \nown 1", "shared LINE\t\nshared line", "own 2\r\nSHARED LINE", "É\nshared line x",
    "é\nÉ", "\x0bÉ", "a\n" * 5000 + "a", "a\n b", "A", "own 3", " ", "shared line",
]


@pytest.mark.parametrize("min_docs,min_chars", [(2, 1), (3, 1), (3, 2), (1, 1)])
def test_matches_brute_force(spark, min_docs, min_chars):
    docs = _docs(spark, TEXTS)
    index = LineIndex.build(docs, min_docs, min_chars, shards=4)
    expected = brute_force(TEXTS, min_docs, min_chars)
    assert _rows(index.clean(docs)) == expected
    assert _rows(index.clean(docs, max_filter_bytes=0)) == expected


def test_documents_come_and_go(spark):
    rng = np.random.default_rng(3)
    texts = ["\n".join(f"line {x}" for x in rng.integers(0, 40, 6)) for _ in range(60)]
    kept, gone = texts[:40], texts[40:]
    index = LineIndex.build(_docs(spark, kept), 5, shards=3)
    changed = index.add(_docs(spark, gone, 40)).remove(_docs(spark, gone, 40))
    assert changed.counts.exceptAll(index.counts).count() == index.counts.exceptAll(changed.counts).count() == 0
    assert _rows(changed.clean(_docs(spark, kept))) == brute_force(kept, 5)
    assert _rows(index.add(_docs(spark, gone, 40)).clean(_docs(spark, texts))) == brute_force(texts, 5)


def test_cuckoo_filter_never_misses_a_member():
    digests = np.random.default_rng(1).integers(0, 256, (5000, 16), dtype=np.uint8)
    held = CuckooFilter.sized(5000)
    assert held.insert(digests) and held.holds(digests).all()
    held.delete(digests[:2500])
    assert held.holds(digests[2500:]).all()
    assert held.holds(digests[:2500]).mean() < 0.01


def test_empty_table(spark):
    docs = _docs(spark, TEXTS).limit(0)
    assert LineIndex.build(docs).clean(docs).count() == 0


def test_job_over_the_sample(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).orderBy("doc_id").collect()
    expected = brute_force([r["text"] for r in docs], 10)
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"]) for r in line_dedup(spark, small_dir).collect()}
    assert got == {docs[i]["doc_id"]: x[1:] for i, x in expected.items()}
    assert sum(x[1] for x in got.values()) > 0
