"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest

from sessionlens.llm import near_dedup as near_dedup_module
from sessionlens.llm import words
from sessionlens.llm.near_dedup import REGISTERS, estimate, near_dedup, near_duplicates, sketch


def _shingles(text, k):
    w = re.findall(r"[^ \t\n\x0b\x0c\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else ({tuple(w)} if w else set())


def brute_force(rows, k, percent=80):
    """doc_id -> (n_shingles, component_id), from an index of shared shingles."""
    sets = {i: _shingles(t, k) for i, t in rows}
    holders, name = {}, {i: i for i in sets}

    def find(x):
        while name[x] != x:
            x = name[x]
        return x

    for i, s in sorted(sets.items()):
        shared = {}
        for x in s:
            for j in holders.setdefault(x, []):
                shared[j] = shared.get(j, 0) + 1
            holders[x].append(i)
        for j, both in shared.items():
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                a, b = find(i), find(j)
                name[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def _got(df):
    rows = df.collect()
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


def test_small_and_odd_texts(spark):
    rng = np.random.default_rng(5)
    base = [f"w{x}" for x in rng.integers(0, 500, 120)]
    texts = [None, "", " \n", "one", "ONE", "one two", "É a b c d", "é a b c d", "x " * 30000, "x " * 29000, " ".join(base), " ".join(base).upper()]
    for edits in (2, 4, 6, 8, 30):  # made-up near copies, ever further from the first
        copy = list(base)
        for at in rng.integers(0, 120, edits):
            copy[at] = f"new{edits}-{at}"
        texts.append("\n".join(copy))
    docs = spark.createDataFrame([(i, t, "k", 0) for i, t in enumerate(texts)], "doc_id long, text string, node string, component int")
    assert _got(near_duplicates(docs, 3)) == brute_force(list(enumerate(texts)), 3)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_many_copies_that_differ_from_each_other(spark, monkeypatch):
    monkeypatch.setattr(near_dedup_module, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(9)
    base, rows = [f"w{x}" for x in range(150)], []
    for i in range(90):  # made-up copies around the limit, some linked through others only
        copy = list(base)
        for at in rng.integers(0, 150, rng.integers(1, 7)):
            copy[at] = f"own{i}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert _got(near_duplicates(docs, 4)) == brute_force(rows, 4)


def test_short_texts_just_at_the_limit_are_linked(spark):
    rows = []
    for i in range(3000):  # made-up pairs that share four of five words
        shared = " ".join(f"w{i}-{k}" for k in range(4))
        rows += [(2 * i, shared), (2 * i + 1, f"{shared} own{i}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [i for i, (_, component) in _got(near_duplicates(docs, 1)).items() if component != i - i % 2] == []


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(2)
    for n in (10, 300, 20000):
        x = words.mix(rng.integers(0, 1 << 62, n, dtype=np.uint64))
        one, two = np.unique(x[: int(n * 0.9)]), np.unique(x[int(n * 0.1) :])
        got = estimate((sketch(one) == sketch(two)).mean(), len(one), len(two))
        assert got == pytest.approx(0.8, abs=4 * (0.16 / REGISTERS) ** 0.5)


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    text = " ".join(f"word{i}" for i in range(3000)).encode()
    data = np.frombuffer(text * 2, np.uint8)
    starts = np.array([0, len(text), len(text), 2 * len(text)])
    whole = words.hash_words(data, starts)
    monkeypatch.setattr(words, "BLOCK_BYTES", 100)
    for a, b in zip(whole, words.hash_words(data, starts)):
        assert (a == b).all()
    assert whole[3].tolist() == [0, 3000, 3000, 6000]


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_job_over_the_samples(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text").collect()]
    assert _got(near_dedup(spark, data_dir)) == brute_force(rows, 4)
