"""Runs of repeated words against their definition, tried on every stretch."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from sessionlens.llm.periodic_runs import find_runs, lyndon_lengths, repeated_runs, run_report


def brute_runs(words, min_words=6, min_periods=4):
    """All runs, from the definition: for each period, the longest stretches of words equal to those a period on."""
    codes, found = np.unique(np.array(words or [""]), return_inverse=True)[1], set()
    for q in range(1, len(words) // min_periods + 1):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], codes[:-q] == codes[q:], [False]])))
        for start, end in edges.reshape(-1, 2).tolist():
            if end + q - start >= max(min_words, min_periods * q):
                if not any((codes[start : end + q - p] == codes[start + p : end + q]).all() for p in range(1, q)):
                    found.add((start, end + q - start, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts(rng, n):
    """Made-up texts of few different words, many with nested repetitions."""
    for _ in range(n):
        words = rng.integers(0, rng.integers(1, 6), rng.integers(0, 60)).tolist()
        for _ in range(rng.integers(0, 3)):
            at = int(rng.integers(0, len(words) + 1))
            words[at:at] = (words[at : at + int(rng.integers(1, 7))] or [9]) * int(rng.integers(2, 7))
        yield words[:400]


def test_lyndon_lengths_by_definition():
    for codes in _texts(np.random.default_rng(1), 300):
        expected = [max(k for k in range(1, len(codes) - i + 1) if all(codes[i : i + k] < codes[i + j : i + k] for j in range(1, k))) for i in range(len(codes[:80]))]
        assert lyndon_lengths(np.array(codes, dtype=np.int64)).tolist()[:80] == expected


@pytest.mark.parametrize("min_words,min_periods", [(6, 4), (1, 3), (20, 5)])
def test_all_runs_of_small_texts(min_words, min_periods):
    for codes in _texts(np.random.default_rng(2), 1500):
        words = [b"w%d" % x for x in codes]
        assert [tuple(r) for r in find_runs(words, min_words, min_periods).tolist()] == brute_runs(words, min_words, min_periods)


def test_long_runs_and_sequences_without_any():
    assert find_runs([b"x"] * 100_000).tolist() == [[0, 100_000, 1]]
    assert find_runs([b"a", b"b", b"c"] * 30_000 + [b"a"]).tolist() == [[0, 90_001, 3]]
    # The Thue-Morse sequence never repeats a stretch three times; sums of powers can't tell its stretches apart.
    assert not len(find_runs([b"%d" % (i.bit_count() & 1) for i in range(1 << 15)]))
    fibonacci = [b"a"], [b"a", b"b"]
    while len(fibonacci[1]) < 5000:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    assert [tuple(r) for r in find_runs(fibonacci[1][:1500], 2, 3).tolist()] == brute_runs(fibonacci[1][:1500], 2, 3)
    with pytest.raises(ValueError, match="3 or more"):
        find_runs([], 1, 2)


def test_odd_rows_and_report(spark):
    texts = [None, "", " \n", "No no no no no no", "no no no no no no", "É é É é É é É é", "a\tb a\nb a b a b c a a a a a a", "word " * 50_000]
    rows = [(None if i == 4 else i % 6, t, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, runs string")
    found = repeated_runs(docs)
    got = sorted((str(r["doc_id"]), r["text"], [tuple(x) for x in r["runs"]]) for r in found.collect())
    expected = []
    for doc_id, text, _, _ in rows:
        words = (text or "").split()
        runs = [(0, 50_000, 1)] if len(words) > 1000 else brute_runs(words)
        expected.append((str(doc_id), collapsed(words, runs), runs))
    assert got == sorted(expected)

    report = {(r["doc_id"], r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in run_report(found).collect()}
    assert report == {(0, 0, None, None, None, None), (1, 0, None, None, None, None), (2, 0, None, None, None, None), (3, 0, None, None, None, None),
                      (None, 1, 0, 6, 1, 6000), (5, 1, 0, 8, 2, 4000), (0, 2, 0, 8, 2, 4000), (1, 1, 0, 50_000, 1, 50_000_000)}
    assert run_report(repeated_runs(docs.limit(0))).count() == 0


@pytest.mark.parametrize("sample", ["tiny_dir", "odd_dir"])
def test_samples_by_definition(spark, request, sample):
    docs = spark.read.parquet(os.path.join(request.getfixturevalue(sample), "documents.parquet")).select("doc_id", "text")
    got = {(r["doc_id"], r["n_runs"], r["runs_sha256"], r["collapsed_sha256"]) for r in run_report(repeated_runs(docs)).collect()}
    expected = set()
    for doc_id, text in docs.collect():
        words = [x.decode() for x in (text or "").encode().split()]
        runs = brute_runs(words)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        expected.add((doc_id, len(runs), *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, collapsed(words, runs)))))
    assert got == expected
