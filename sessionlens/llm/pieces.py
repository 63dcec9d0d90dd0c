"""SentencePiece encoding and decoding of whole texts by a Viterbi search over a prefix tree of words.

A text becomes words that keep the spaces before them, and one more space stands
at its start: no piece crosses from another character to a following space.
The distinct words of a batch are sorted, which lays out their prefix tree
depth-first; neighbouring words share a prefix, and the search state of every
position inside it (best score, last piece, where that piece began) is kept
from one word to the next.  Only what follows the shared prefix is computed.
The pieces that end at a character come from an automaton over all pieces, one
step a character.

A model of independent pieces takes the path with the highest sum of scores.
In a model of merged pairs, a score orders the merges, and the right path is
the one whose neighbouring pieces would not have merged otherwise; the search
then admits only such neighbours.  Either way the ids equal those that the
model's own library gives.

Characters without a piece, and a literal ``\\u2581``, become byte pieces, so
every text decodes to itself.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.tables import text_rows
from sessionlens.llm.words import slices
from sessionlens.sources.tables import read_table

MARK = "\u2581"

# Stands for a mark that the text itself holds; its ids are the mark's bytes.
LITERAL_MARK = ""

# Bytes of text that a task encodes at once, and of encoded words that it keeps between batches before it starts anew.
SLICE_BYTES = 1 << 20
KEPT_BYTES = 96 << 20

ENCODED_SCHEMA = "doc_id long, pieces array<int>"


class PieceCoder:
    """Encodes and decodes with the pieces and scores of a SentencePiece model."""

    def __init__(self, model: bytes):
        made = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = made.get_piece_size()
        names = [made.id_to_piece(i) for i in range(size)]
        self.bytes = {int(names[i][3:5], 16): i for i in range(size) if made.is_byte(i)}
        special = (made.is_byte, made.is_control, made.is_unknown, made.is_unused)
        self.ids = {names[i].replace(MARK, " "): i for i in range(size) if not any(f(i) for f in special)}
        self.scores = {name: made.get_score(i) for name, i in self.ids.items()}
        self.unknown_score = min(self.scores.values()) - 10
        self.beginnings = {name[:i] for name in self.ids for i in range(1, len(name) + 1)}
        self.states: dict[str, tuple[str, list[tuple[str, int, float]]]] = {}
        self.steps = dict(self.states)
        # Whole numbers are merge ranks; models of independent pieces have log probabilities.
        self.merged = all(float(x).is_integer() for x in self.scores.values())
        self.growth = lru_cache(maxsize=None)(self._growth)
        self.stay_apart = lru_cache(maxsize=200_000)(self._stay_apart)
        self.text = [b""] * size
        for name, i in self.ids.items():
            self.text[i] = name.encode()
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])
        self.literal_mark = np.array([self.bytes[b] for b in MARK.encode()], dtype=np.int32).tobytes()
        self.known = {LITERAL_MARK: self.literal_mark}
        self.size = 0

    def _growth(self, piece: str) -> tuple[list[str], list[str]] | None:
        """How merging the best-scored neighbours first builds a piece: what holds its first and its last character
        from step to step.  None if other pieces come out."""
        if len(piece) == 1:
            return [piece], [piece]
        parts = list(piece)
        while len(parts) > 2:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                return None
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        left, right = self.growth(parts[0]), self.growth(parts[1])
        return (left[0] + [piece], right[1] + [piece]) if left and right else None

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` and ``right`` as neighbours; with an empty ``left``, whether it makes ``right``."""
        grown = self.growth(right)
        if not left or not grown:
            return grown is not None
        ends, starts = self.growth(left)[1], grown[0]
        i = j = 0
        while True:
            across = self.scores.get(ends[i] + starts[j])
            more_left = self.scores[ends[i + 1]] if i + 1 < len(ends) else -np.inf
            more_right = self.scores[starts[j + 1]] if j + 1 < len(starts) else -np.inf
            if across is not None and across > more_left and across >= more_right:
                return False
            if more_left == more_right == -np.inf:
                return True
            if more_left >= more_right:
                i += 1
            else:
                j += 1

    def _step(self, read: str) -> tuple[str, list[tuple[str, int, float]]]:
        """The longest end of ``read`` that begins a piece, and all pieces at its end, longest first."""
        state = read
        while state and state not in self.beginnings:
            state = state[1:]
        if state not in self.states:
            ends = [state[i:] for i in range(len(state))]
            self.states[state] = state, [(x, len(x), self.scores[x]) for x in ends if x in self.scores]
        self.steps[read] = self.states[state]
        return self.steps[read]

    def _search(self, found: set[str]) -> None:
        """Encode words into ``known``, walking their prefix tree depth-first."""
        before = ""
        # path[i]: best score of the first i characters, the last piece ("" for a character without one), its start,
        # and the automaton's state.
        path: list[tuple[float, str, int, str]] = [(0.0, "", 0, "")]
        steps, stay_apart, merged = self.steps, self.stay_apart, self.merged
        for word in sorted(found):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del path[shared + 1 :]
            score, _, _, state = path[shared]
            for end in range(shared + 1, len(word) + 1):
                read = state + word[end - 1]
                state, ends = steps.get(read) or self._step(read)
                best = (score + self.unknown_score, "", end - 1, state)
                for piece, size, worth in ends:
                    total, last, _, _ = path[end - size]
                    if merged:
                        if stay_apart(last, piece):
                            best = (total + worth, piece, end - size, state)
                            break
                    elif total + worth > best[0]:
                        best = (total + worth, piece, end - size, state)
                path.append(best)
                score = best[0]
            ids: list[int] = []
            end = len(word)
            while end:
                _, piece, start, _ = path[end]
                if piece:
                    ids.append(self.ids[piece])
                else:
                    ids += [self.bytes[b] for b in reversed(word[start:end].encode())]
                end = start
            self.known[word] = array("i", reversed(ids)).tobytes()
            self.size += 240 + 4 * len(ids) + 2 * len(word)
            before = word

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        split = [_words(text) for text in texts]
        held = set().union(*split)
        new = held.difference(self.known)
        if self.size > KEPT_BYTES:
            self.known, self.steps, self.size = {LITERAL_MARK: self.literal_mark}, {}, 0
            new = held.difference(self.known)
        self._search(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32) for words in split]

    def decode(self, pieces: np.ndarray) -> str:
        """The text that was encoded."""
        return b"".join(map(self.text.__getitem__, pieces.tolist()))[1:].decode()


# A word: spaces and what follows them.  A line break has no piece of its own and stands alone.
_WORD = re.compile(" *[^ \n]+| +|\n")


def _words(text: str) -> list[str]:
    """Words of a text with the spaces before them; a literal mark stays apart, as a word that no piece matches."""
    if not text:
        return []
    if MARK not in text:
        return _WORD.findall(" " + text)
    first, *rest = text.split(MARK)
    out = _WORD.findall(" " + first)
    for part in rest:
        out += [LITERAL_MARK, *_WORD.findall(part)]
    return out


@lru_cache(maxsize=1)
def _coder(model: bytes) -> PieceCoder:
    """One coder for all tasks of a Python worker."""
    return PieceCoder(model)


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _encoded(batches: Iterator[pa.RecordBatch], coder: PieceCoder) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """``doc_id, pieces`` for a few documents at a time, and the pieces once more as arrays."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            ids = coder.encode(part.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            pieces = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pieces], ["doc_id", "pieces"]), ids


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, pieces`` for every row; a NULL or empty text has no pieces."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (rows for rows, _ in _encoded(batches, _coder(model)))

    return text_rows(docs).mapInArrow(encode, ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, pieces, text`` with the text that the pieces stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for batch in batches:
            texts = [coder.decode(np.asarray(x.values)) for x in batch.column("pieces")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "pieces", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decode, f"{ENCODED_SCHEMA}, text string")


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, pieces, n_pieces`` of every row, with the SHA-256 of the text decoded from them.

    One Python worker encodes and decodes, so a task keeps one coder.
    """

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for rows, ids in _encoded(batches, coder):
            digests = [hashlib.sha256(coder.decode(x).encode()).hexdigest() for x in ids]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(digests, pa.string())], ["doc_id", "pieces", "decoded_sha256"])

    made = text_rows(docs).mapInArrow(both, f"{ENCODED_SCHEMA}, decoded_sha256 string")
    return made.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "decoded_sha256")


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` as piece ids."""
    return round_trip(read_table(spark, data_dir, "documents"), read_model())
