"""Conversations formatted for training, with shared beginnings written once.

Conversations sorted by their turns lie in the depth-first order of their
prefix tree: each shares its first turns with the one before it.  Walking them
in that order, only turns that differ from the previous conversation are
written; the others are already there.  Conversations are packed into
sequences of about `PACK_TOKENS`; a beginning shared by more conversations
than fit into one sequence is written once in each.

Every written turn is a node of its sequence with

* ``start`` and ``end``: its tokens; ``text_start`` and ``text_end``: those of its text alone,
* ``position``: the position id of its first token, counted along its own conversation,
* ``ancestors``: the intervals of earlier tokens that it may attend to, besides its own,
* ``loss``: whether its text is learned from (the assistant's turns).

A turn is written as ``<turn>role``, a line break, the text and ``</turn>`` with
a line break.  In roles and texts a backslash becomes ``\\\\`` and ``<`` becomes
``\\l`` (in roles, a line break ``\\n``), so no text can look like a mark, and
every conversation can be read back.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACK_TOKENS = 1 << 16
LEARNED_ROLE = "assistant"

# Longer texts are given to the tokenizer in parts, so its work stays in proportion.
PART_CHARS = 20_000

# How a text is split before its parts are encoded; belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_NODE = pa.struct(
    [(x, pa.int32()) for x in ("start", "text_start", "text_end", "end", "position")] + [("loss", pa.bool_()), ("ancestors", pa.list_(_SPAN))]
)
_PATH = pa.struct([("conv_id", pa.int64()), ("path", pa.list_(pa.int32()))])
_PACKS = pa.schema([("pack_id", pa.int64()), ("tokens", pa.list_(pa.int32())), ("nodes", pa.list_(_NODE)), ("conversations", pa.list_(_PATH))])
PACKS_SCHEMA = (
    "pack_id long, tokens array<int>, nodes array<struct<start int, text_start int, text_end int, end int, position int, loss boolean, "
    "ancestors array<struct<start int, end int>>>>, conversations array<struct<conv_id long, path array<int>>>"
)
READ_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<", "\\l")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"l": "<", "n": "\n"}.get(m[1], m[1]), text)


def read_ranks(path: str | None = None) -> bytes:
    """A tokenizer's rank file; by default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _tokenizer(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


class _Pack:
    """One sequence while conversations are added to it in sorted order."""

    def __init__(self, encode):
        self.encode, self.tokens, self.nodes, self.conversations = encode, [], [], []
        self.last: list[tuple[str, str]] = []
        self.path: list[int] = []
        self.listed = 0

    def full(self) -> bool:
        return max(len(self.tokens), self.listed) >= PACK_TOKENS

    def _write(self, role: str, text: str, parent: dict | None) -> dict:
        start = len(self.tokens)
        self.tokens += self.encode(f"<turn>{escape(role)}".replace("\n", "\\n") + "\n")
        text_start = len(self.tokens)
        self.tokens += self.encode(escape(text))
        text_end = len(self.tokens)
        self.tokens += self.encode("</turn>\n")
        seen, position = [], 0
        if parent:
            seen, position = list(parent["ancestors"]), parent["position"] + parent["end"] - parent["start"]
            if seen and seen[-1]["end"] == parent["start"]:
                seen[-1] = {"start": seen[-1]["start"], "end": parent["end"]}
            else:
                seen.append({"start": parent["start"], "end": parent["end"]})
        spans = {"start": start, "text_start": text_start, "text_end": text_end, "end": len(self.tokens)}
        return spans | {"position": position, "loss": role == LEARNED_ROLE, "ancestors": seen}

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.last)) and turns[shared] == self.last[shared]:
            shared += 1
        self.path = self.path[:shared]
        for role, text in turns[shared:]:
            self.nodes.append(self._write(role, text, self.nodes[self.path[-1]] if self.path else None))
            self.path.append(len(self.nodes) - 1)
        self.last = turns
        self.listed += max(1, len(self.path))
        self.conversations.append({"conv_id": conv_id, "path": list(self.path)})


def pack_conversations(conversations: DataFrame, ranks: bytes) -> DataFrame:
    """Sequences of formatted conversations: ``pack_id, tokens, nodes, conversations``.

    ``conversations`` has a row for each turn: ``conv_id, turn, role, text``.
    Turns are ordered by ``turn`` (NULL first), equal ones by role and text; a
    NULL role or text is empty.  Rows without a ``conv_id`` form one
    conversation.  ``path`` lists the nodes of a conversation.
    """
    empty = F.lit("")
    turn = F.struct(F.col("turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    whole = conversations.select("conv_id", turn.alias("said")).groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("turns"))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [b"".join(xxhash.xxh3_64_digest(f"{x['role']}\n{x['text']}") for x in turns) for turns in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], ["conv_id", "turns", "key"])

    turns_type = "array<struct<turn: bigint, role: string, text: string>>"
    keyed = whole.select("conv_id", F.col("turns").cast(turns_type).alias("turns")).mapInArrow(key, f"conv_id long, turns {turns_type}, key binary")
    ordered = keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").select("conv_id", "turns")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = _tokenizer(ranks)
        number = TaskContext.get().partitionId() << 32

        def encode(text: str) -> list[int]:
            return [x for i in range(0, len(text), PART_CHARS) for x in made.encode_ordinary(text[i : i + PART_CHARS])]

        def row(full: _Pack) -> pa.RecordBatch:
            values = {"pack_id": number, "tokens": full.tokens, "nodes": full.nodes, "conversations": full.conversations}
            return pa.RecordBatch.from_pylist([values], schema=_PACKS)

        open_pack = _Pack(encode)
        for batch in batches:
            for i in range(batch.num_rows):
                turns = [(x["role"], x["text"]) for x in batch.column("turns")[i].as_py()]
                open_pack.add(batch.column("conv_id")[i].as_py(), turns)
                if open_pack.full():
                    yield row(open_pack)
                    number, open_pack = number + 1, _Pack(encode)
        if open_pack.conversations:
            yield row(open_pack)

    return ordered.mapInArrow(pack, PACKS_SCHEMA)


_TURN = re.compile(r"<turn>([^<\n]*)\n([^<]*)</turn>\n")


def read_conversations(packs: DataFrame, ranks: bytes) -> DataFrame:
    """Each conversation as read back from the sequences: turns, text under the loss, and formatted length."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = _tokenizer(ranks)
        for batch in batches:
            for pack in batch.to_pylist():
                tokens, nodes = pack["tokens"], pack["nodes"]
                decode = lambda a, b: made.decode_bytes(tokens[a:b]).decode()
                texts = [decode(x["start"], x["end"]) for x in nodes]
                learned = [unescape(decode(x["text_start"], x["text_end"])) if x["loss"] else "" for x in nodes]
                rows = []
                for conv in pack["conversations"]:
                    whole = "".join(texts[i] for i in conv["path"])
                    turns = [(unescape(role), unescape(text)) for role, text in _TURN.findall(whole)]
                    loss = "".join(learned[i] for i in conv["path"])
                    said = "".join(f"{role}\n{text}\n" for role, text in turns)
                    digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, loss)]
                    rows.append((conv["conv_id"], len(turns), digests[0], len(loss), digests[1], len(whole)))
                names = [x.split()[0] for x in READ_SCHEMA.split(", ")]
                types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return packs.mapInArrow(read, READ_SCHEMA)


def chat_format(conversations: DataFrame, ranks: bytes) -> DataFrame:
    """Pack conversations and read every one of them back."""
    return read_conversations(pack_conversations(conversations, ranks), ranks)
