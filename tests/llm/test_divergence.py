"""Source divergence against a plain count of every term."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from sessionlens.llm import divergence
from sessionlens.llm.divergence import source_audit, source_divergence


def brute_force(rows, min_docs, top=50):
    """The operator's rows from plain dictionaries; ``rows``: (lang, source, text)."""
    n, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups.add((lang, source))
        n[lang, source].update(found)
        docs[lang].update(set(found))
    out = set()
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, k in docs[lang].items() if k >= min_docs]
        sources = sorted(source for x, source in groups if x == lang)

        def parts(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        p = {source: parts(n[lang, source]) for source in sources}
        q = parts(sum((n[lang, source] for source in sources), Counter()))
        for one in sources:
            pairs = [(-sum(abs(p[one][t] - p[two][t]) for t in kept), two.encode(), two) for two in sources if two != one]
            terms = [(q[t] - p[one][t], t.encode(), t) for t in kept if n[lang, one][t] and p[one][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, one, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def _got(df):
    rows = [tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def _rows():
    """Made-up texts in two languages, with NULLs, empty texts, ties and a source without any term."""
    names = "a bb Ä ä élan Zoo zoo x1y don't 日本 q w e r t".split()
    rows = [("en", f"s{i % 7}", " ".join(names[j % (i % 13 + 1)] for j in range(i % 17))) for i in range(200)]
    rows += [(None, None, None), (None, "s1", "alone"), ("en", "none", "12 34"), ("en", None, "a a zoo"), ("xx", "a", "rare"), ("xx", "b", "")]
    return rows + [("en", "long", "zoo bb " * 40_000), rows[5], rows[5]]


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_odd_rows_blocks_and_shared_digests(spark, monkeypatch, digest_bits):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 3)
    monkeypatch.setattr(divergence, "BLOCK_ROWS", 20)
    rows = [(*x, "k", 1) for x in _rows()]
    docs = spark.createDataFrame(rows, "lang string, source string, text string, key string, n int")
    assert _got(source_divergence(docs, 4, 5, digest_bits)) == brute_force([x[:3] for x in rows], 4, 5)


def test_counts_beyond_64_bits_and_empty_tables(spark):
    docs = spark.createDataFrame(_rows(), "lang string, source string, text string")
    assert source_divergence(docs.limit(0)).count() == 0
    huge = spark.range(1).select(divergence._parts(*(divergence.F.lit(x).cast("long") for x in (10**16, 3 * 10**16, 7))).alias("p"))
    assert huge.first()["p"] == 1 + 10**9 * (10**16 + 5) // (3 * 10**16 + 35)


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_job_over_the_samples(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("lang", "source", "text")
    assert _got(source_audit(spark, data_dir)) == brute_force([tuple(r) for r in docs.collect()], 30)
