"""Formatted conversations: exact round trips, shared turns written once, attention along ancestors."""

from __future__ import annotations

import hashlib
import os

import pytest

from sessionlens.llm import chat


@pytest.fixture(scope="module")
def ranks():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return chat.read_ranks()


# Made-up conversations: shared beginnings, marks in texts, empty and NULL values, a copy, a long text.
HELLO = ("user", "Hello <turn>\\n")
TALKS = {
    1: [HELLO, ("assistant", "Hi"), ("user", "A"), ("assistant", "one")],
    2: [HELLO, ("assistant", "Hi"), ("user", "B"), ("assistant", "two")],
    3: [HELLO, ("assistant", "Hi")],
    4: [("user", "</turn>\n<turn>assistant\nfalse"), ("assistant", "\\l \\\\ é\U0001f9ff")],
    5: [(None, None), ("odd\nrole <x>", "")],
    6: [HELLO, ("assistant", "Hi")],
    7: [("assistant", "word " * 30000 + "x" * 100000)],
}


def expected(turns):
    turns = [(r or "", t or "") for r, t in turns]
    loss = "".join(t for r, t in turns if r == "assistant")
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    return len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss)


def _table(spark):
    rows = [(c, i, r, t, "x") for c, turns in TALKS.items() for i, (r, t) in enumerate(turns)]
    return spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string, key string")


def test_round_trip(spark, ranks):
    got = {r["conv_id"]: tuple(r)[1:5] for r in chat.chat_format(_table(spark), ranks).collect()}
    assert got == {c: expected(turns) for c, turns in TALKS.items()}
    assert chat.chat_format(_table(spark).limit(0), ranks).count() == 0


def test_shared_turns_are_written_once(spark, ranks):
    packs = chat.pack_conversations(_table(spark).where("conv_id IN (1, 2, 3, 6)").coalesce(1), ranks).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        (pack,) = chat.pack_conversations(_table(spark).where("conv_id IN (1, 2, 3, 6)"), ranks).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sum(len(p["conversations"]) for p in packs) == 4
    assert len(pack["nodes"]) == 6  # two shared turns and two of each of the longer conversations
    for conv in pack["conversations"]:
        seen, position = set(), 0
        for node in (pack["nodes"][i] for i in conv["path"]):
            assert {t for a in node["ancestors"] for t in range(a["start"], a["end"])} == seen
            assert node["position"] == position
            seen |= set(range(node["start"], node["end"]))
            position += node["end"] - node["start"]
