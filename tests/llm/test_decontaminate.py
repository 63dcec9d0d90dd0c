"""Benchmark search against every passage scored by brute force, and against literal containment."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np

from sessionlens.llm import decontaminate


def _items(rng, n):
    return [(i, " ".join(f"w{x}" for x in rng.zipf(1.3, rng.integers(1, 70)) % 900), None) for i in range(n)]


def _runs(held, size):
    return {tuple(held[i : i + size]) for i in range(len(held) - size + 1)} if size else set()


def _expected(items, text):
    """Items of one text, with every passage scored for every item."""
    held = {i: question.split() for i, question, _ in items}
    holders = Counter(w for x in held.values() for w in set(x))
    mean = sum(map(len, held.values())) / len(held)
    found = set()
    for i, item in held.items():
        short, cut = len(item) < 8, len(item) if len(item) < 8 else len(item) // 2
        sides = [x for x in (item[:cut], item[cut:]) if x]
        norm = 1.2 * (0.25 + 0.75 * len(item) / mean)
        weight = {w: math.log(1 + (len(held) - holders[w] + 0.5) / (holders[w] + 0.5)) * k * 2.2 / (k + norm) for w, k in Counter(item).items()}
        half = 1 << max(4, len(item).bit_length())
        for start in range(0, len(text), half):
            passage = text[start : start + 2 * half]
            if sum(weight.get(w, 0) for w in set(passage)) < 0.5 * sum(weight.values()):
                continue
            runs = [(_runs(x, size), _runs(passage, size)) for x in sides for size in [len(x) if short else min(3, len(x))]]
            if all(len(own & other) >= 0.5 * len(own) for own, other in runs):
                found.add(i)
    return found


def test_search_equals_scoring_every_passage(spark, monkeypatch):
    rng = np.random.default_rng(11)
    items = _items(rng, 90)
    texts = []
    for _ in range(60):  # made-up documents that hold whole, cut and edited items
        text = [f"w{x}" for x in rng.zipf(1.3, 400) % 900]
        item = items[int(rng.integers(90))][1].split()
        at = int(rng.integers(0, 350))
        text[at:at] = item[: max(1, int(len(item) * rng.uniform(0.4, 1)))]
        texts.append(text)
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    expected = {(i, item) for i, text in enumerate(texts) for item in _expected(items, text)}
    found = sorted(map(tuple, decontaminate.contaminated(docs, benchmark).collect()))
    assert {x[:2] for x in found} == expected and len(found) == len(expected) > 100
    # A benchmark too large for one index gives the same rows, with the same scores.
    monkeypatch.setattr(decontaminate, "INDEX_WORDS", 700)
    split = sorted(map(tuple, decontaminate.contaminated(docs, benchmark).collect()))
    assert [x[:2] for x in split] == [x[:2] for x in found] and np.allclose([x[2:] for x in split], [x[2:] for x in found])


def test_short_items_and_short_answers(spark):
    # Made-up questions; their answers have one or two words, or none.
    items = [
        (1, "Which made up river runs through the town of Nowhere", "Blue Brook"),
        (2, "Which made up river runs through the town of Elsewhere", "Brook"),
        (3, "name the tallest tree", None),
        (4, "capital of Nowhere", "Anyplace"),
        (5, None, "the seven made up hills of the old northern coast"),
    ]
    texts = [
        "Quiz: which made up river runs through the town of nowhere ? blue brook of course",
        "Quiz: which made up river runs through the town of nowhere ? red brook of course",
        "please name the tallest tree now",
        "please name the very tallest tree now",
        "the capital of nowhere is anyplace",
        "the capital of nowhere is elsewhere",
        "we saw the seven made up hills of the old northern coast today",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.contaminated(docs, spark.createDataFrame(items, "item_id long, text string, answer string")).collect()
    got = {(r["doc_id"], r["item_id"]) for r in found}
    # Questions 1 and 2 differ in a single word, so a text with the answer of both holds both.
    assert got == {(0, 1), (0, 2), (1, 2), (2, 3), (4, 4), (6, 5)}


def test_odd_rows(spark):
    item = "What is the tallest made up hill of all\nIt is Mount Nowhere near the coast"
    docs = spark.createDataFrame(
        [(1, None, 5), (2, "", 5), (3, "x " * 9000 + item.upper() + " y" * 50, 5), (4, item[:38], None), (5, "clean text", 1), (None, item, 1)],
        "doc_id long, text string, item_id int",
    )
    bench = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.contaminated(docs, bench).collect()} == {(3, 7), (None, 7)}
    assert {r["doc_id"] for r in decontaminate.clean_documents(docs, bench).collect()} == {1, 2, 4, 5}
    assert decontaminate.contaminated(docs, bench.limit(0)).count() == decontaminate.contaminated(docs.limit(0), bench).count() == 0
    split = bench.selectExpr("item_id", "split(text, '\n')[0] AS text", "get(split(text, '\n'), 1) AS answer")
    assert decontaminate.contaminated(docs, split).select("doc_id").distinct().count() == 2


def test_job_finds_every_literal_copy(spark, small_dir):
    read = lambda name: spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).collect()
    plain = lambda text: " " + " ".join((text or "").lower().split()) + " "
    docs, items = read("documents"), read("benchmark")
    expected = {(d["doc_id"], i["item_id"]) for d in docs for i in items if plain(i["text"]) in plain(d["text"])}
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_leaks(spark, small_dir).collect()}
    print(len(expected), got - expected)
    assert expected <= got and len(got - expected) <= 0.05 * len(expected) + 1
