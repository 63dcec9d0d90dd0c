"""Sequence packing against the tokenizer itself, all combinations by brute force, and the smallest possible number."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionlens.llm.packing import fullest_sequences, pack, packed_sequences, sequence_packing, token_pieces, tokenizer_file


def _encoded(texts):
    found = Tokenizer.from_file(tokenizer_file()).encode_batch([x or "" for x in texts], add_special_tokens=False)
    return [x.ids + [0] for x in found]


def _check_places(rows, size):
    """Pieces fill their sequences from 0 on without gaps; gives the number of sequences."""
    held = defaultdict(list)
    for r in rows:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in held.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    return len(held)


def test_each_combination_is_the_fullest_with_the_longest_piece():
    rng = np.random.default_rng(4)
    for _ in range(60):
        size = int(rng.integers(5, 40))
        pieces = sorted(rng.integers(1, size + 1, rng.integers(1, 11)).tolist(), reverse=True)
        counts = {x: pieces.count(x) for x in pieces}
        for used, times in fullest_sequences(counts, size):
            for _ in range(times):
                rest = pieces[1:]
                best = max(sum(x) for n in range(len(rest) + 1) for x in combinations(rest, n) if sum(x) <= size - pieces[0])
                assert used[pieces[0]] and sum(k * n for k, n in used.items()) == pieces[0] + best
                for length, n in used.items():
                    for _ in range(n):
                        pieces.remove(length)
        assert not pieces


def test_the_plan_stays_small_for_any_number_of_pieces():
    rng = np.random.default_rng(8)
    counts = {i: int(x) for i, x in enumerate(rng.integers(1, 10**9, 2048), 1)}
    plan = fullest_sequences(counts, 2048)
    assert len(plan) < 5 * 2048
    total = sum(k * n for k, n in counts.items())
    fewest = max(-(-total // 2048), sum(n for k, n in counts.items() if k > 1024))
    assert sum(times for _, times in plan) <= 1.005 * fewest


def test_odd_texts_give_the_tokenizers_ids(spark):
    texts = [None, "", " \n\t", "Hello  WORLD's 123", "a<|endoftext|>b c", "é ́x   y\x1cz\u0085w", "ΟΔΟΣ Σ ΟΔΟΣ'Α", "(don't) rock'n'roll's 'test e\u0301'\u0301 x\u0301y a1b22 'Tis''s <|startoftext|>Q", "日本語 テキスト", "word " * 9000, "x" * 30000, "Hello  WORLD's 123"]
    docs = spark.createDataFrame([(None if i == 3 else i % 9, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, length string, task int")
    pieces = token_pieces(docs, tokenizer_file(), 100)
    got = defaultdict(list)
    for r in pieces.withColumn("row", F.monotonically_increasing_id()).orderBy("row").collect():
        if r["piece"] == 0:
            got[r["doc_id"]].append([])
        assert r["start"] == len(got[r["doc_id"]][-1]) == 100 * r["piece"] and r["length"] == len(r["ids"]) // 4 <= 100
        got[r["doc_id"]][-1] += np.frombuffer(r["ids"], "<u4").tolist()
    expected = defaultdict(list)
    for i, ids in enumerate(_encoded(texts)):
        expected[None if i == 3 else i % 9].append(ids)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}

    packed = pack(pieces, 100).cache()
    assert packed.count() == pieces.count()
    _check_places(packed.collect(), 100)
    sequences = {r["sequence_id"]: r for r in packed_sequences(packed).collect()}
    for r in packed.collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert sequences[r["sequence_id"]]["ids"][r["offset"] : r["offset"] + r["length"]] == ids and r["offset"] in sequences[r["sequence_id"]]["starts"]


def test_empty_table_and_pieces_that_do_not_fit(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(empty, tokenizer_file())).count() == 0
    with pytest.raises(ValueError, match="1 to 10"):
        pack(spark.createDataFrame([(11,)], "length long"), 10)


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_job_over_the_samples(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text").collect()
    rows = sequence_packing(spark, data_dir).collect()
    n = _check_places(rows, 2048)
    total = sum(r["length"] for r in rows)
    assert n <= max(1.01 * total / 2048, total / 2048 + 2)
    expected = []
    for doc, ids in zip(docs, _encoded([d["text"] for d in docs])):
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[at : at + 2048], "<u4")
            expected.append((doc["doc_id"], piece, at, len(part), zlib.crc32(part.tobytes())))
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
