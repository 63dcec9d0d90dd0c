"""Repeated passages against a brute-force version."""

from __future__ import annotations

import os
import time

import pytest

from sessionlens.llm.passage_dedup import MIN_WORDS, passage_dedup, repeated_passages, runs, units, without_passages


def _parts(text):
    """Units by reading one character after another."""
    start = i = 0
    while i < len(text):
        i += 1
        if text[i - 1] == "\n" or (text[i - 1] in " \t" and text[i : i + 1] not in (" ", "\t", "\n") and text[start:i].rstrip(" \t")[-1:] in (".", "!", "?")):
            yield start, i
            start = i
    if start < len(text):
        yield start, len(text)


def _runs(parts):
    """Neighbouring units with enough words that would have too few without the first or without the last."""
    sizes = [len(words) for words, _, _ in parts]
    for i in range(len(parts)):
        for j in range(i + 1, len(parts) + 1):
            total = sum(sizes[i:j])
            if total >= MIN_WORDS:
                if min(total - sizes[i], total - sizes[j - 1]) >= MIN_WORDS:
                    break
                yield parts[i:j]


def brute_force(rows):
    first, out = {}, {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        parts = [(tuple(text[a:b].encode().lower().split()), a, b) for a, b in _parts(text or "")]
        for run in _runs([part for part in parts if part[0]]):
            told, before = first.setdefault(tuple(words for words, _, _ in run), (doc, run))
            if (told, before) == (doc, run) or (told == doc and run[0][1] < before[-1][2]):
                continue
            for (words, start, end), (_, first_start, _) in zip(run, before):
                if len(run) == 1 or len(words) < MIN_WORDS:
                    out[doc, start, end] = min(out.get((doc, start, end), (told, first_start)), (told, first_start))
    return {(*at, *origin) for at, origin in out.items()}


# Made-up texts.
LONG = "This passage of some words is told again. And so is this one, with more words!"
TEXTS = [None, "", "\n \n", LONG, "x " + LONG, "Some start. " + LONG + " An end.", LONG.upper() + "\n" + LONG, "e.g. v1.2 is one two three.\n" * 3, "... ?! a b c d e f"]


def test_small_and_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, b"1", 3) for i, t in enumerate(TEXTS)], "doc_id long, text string, digest binary, start int")
    found = repeated_passages(docs)
    assert {tuple(r) for r in found.collect()} == brute_force(list(enumerate(TEXTS)))
    left = {r["doc_id"]: r["text"] for r in without_passages(docs, found).collect()}
    assert left[3] == LONG and left[5] == "Some start. An end." and left[6] == "" and left[0] == ""
    assert repeated_passages(docs.limit(0)).count() == 0


def test_short_lines_go_where_their_run_is_repeated(spark):
    # Made-up verse: no line has enough words to be compared alone.
    verse = "Red leaves fall\nSlow rain\nOn the roof\nNight\n"
    texts = [verse, verse, "Slow rain\nElsewhere\n", "A list of words comes first here.\n" + verse + "Slow rain\n", "na\n" * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeated_passages(docs)
    assert {tuple(r) for r in found.collect()} == brute_force(list(enumerate(texts)))
    left = {r["doc_id"]: r["text"] for r in without_passages(docs, found).collect()}
    assert left == {0: verse, 1: "", 2: texts[2], 3: "A list of words comes first here.\nSlow rain\n", 4: "na\n" * 6}


def test_long_texts_take_linear_time():
    start = time.perf_counter()
    for text in ("a" * 2_000_000, "a." * 1_000_000, ". " * 1_000_000, " " * 2_000_000):
        assert all(end > at for _, at, end in units(text))
        assert all(end > at for _, at, end, _, _ in runs(text))
    assert time.perf_counter() - start < 20


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_job_over_the_samples(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text").collect()]
    assert {tuple(r) for r in passage_dedup(spark, data_dir).collect()} == brute_force(rows)
