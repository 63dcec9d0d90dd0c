"""SentencePiece ids against the model's own library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from sessionlens.llm import pieces


@pytest.fixture(scope="module")
def model():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.read_model()


# Made-up texts: spaces and marks in odd places, characters without a piece, a very long word.
TEXTS = ["", " ", "a", "  two  spaces ", "\n\n x\n", "▁", "a ▁ b▁▁", "\U0001f9ffกé", "x" * 20000, " " * 5000 + "end", "tab\there\r\n"]


def test_round_trip_and_ids(model):
    coder, library = pieces.PieceCoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choice("aeinrst thing the  é\n.,A1") for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    for text, ids in zip(texts, coder.encode(texts)):
        assert coder.decode(ids) == text
        if pieces.MARK not in text:
            assert ids.tolist() == library.encode(text), text[:80]


def test_scores_of_independent_pieces(model):
    coder = pieces.PieceCoder(model)
    coder.merged = False
    coder.scores = {x: -1.0 for x in coder.ids}  # then the fewest pieces win
    best = coder.encode(["the thing is in there"])[0]
    assert coder.decode(best) == "the thing is in there" and len(best) == 5


def test_tables(spark, model, small_dir):
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate([None, *TEXTS])], "doc_id long, text string, pieces array<int>")
    decoded = pieces.decode_documents(pieces.encode_documents(docs, model), model)
    assert [r["text"] for r in decoded.orderBy("doc_id").collect()] == ["", *TEXTS]
    assert pieces.encode_documents(docs.limit(0), model).count() == 0
    rows = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    made = pieces.sentence_pieces(spark, small_dir)
    same = made.join(rows.selectExpr("doc_id", "sha2(coalesce(text, ''), 256) AS wanted"), "doc_id").where("decoded_sha256 = wanted")
    assert same.count() == rows.count() == made.count()
