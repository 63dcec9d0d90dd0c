"""Packing of tokenised documents into sequences of fixed size by minimum bin slack.

A document becomes its token ids and one end-of-text id.  Only documents longer
than a sequence are cut.  How well pieces fill sequences depends on their
lengths alone, and there are at most as many lengths as a sequence has tokens.
So Spark counts the pieces of each length, and the plan is made from these
counts: it stays as small for any number of documents.

1. `fullest_sequences` fills one sequence after the other.  It takes the
   longest piece left and finds, by subset sums over all lengths left, the
   combination that fills the rest best.  The sums are the bits of one large
   number, so adding a piece to all of them is one shift.  A combination is
   used as often as the counts allow before the next one is searched.
2. Every piece gets its number among all pieces of its length: its number
   within its task, plus those of the tasks before.  No task has to see all
   pieces of a common length.
3. That number tells the sequence and the place in the plan.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from sessionlens.llm.tables import stored, text_rows
from sessionlens.llm.words import slices
from sessionlens.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0

# Bytes of text that a task encodes at once, and of encoded parts of words that a Python worker keeps before it starts anew.
SLICE_BYTES = 1 << 20
KEPT_BYTES = 96 << 20

# Part of a word: letters (or any bytes beyond ASCII) with the other characters before them.  No token crosses its end.
_PART = re.compile(rb"[^A-Za-z\x80-\xff\s]*[A-Za-z\x80-\xff]+|[^A-Za-z\x80-\xff\s]+")

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class WordEncoder:
    """Encodes texts with a tokenizer that splits at white space and after letters, asking it once for every distinct part."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        added = [re.escape(x.content.encode()) for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = re.compile(b"|".join(added) or b"(?!)")
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def _split(self, text: bytes) -> list[bytes]:
        """Parts of a text's words; words with special tokens stay whole."""
        if not self.uncut.search(text):
            return _PART.findall(text)
        return [part for word in text.split() for part in ([word] if self.uncut.search(word) else _PART.findall(word))]

    def _learn(self, parts: list[bytes]) -> None:
        found = self.tokenizer.encode([x.decode() for x in parts], is_pretokenized=True, add_special_tokens=False)
        ends = 4 * np.searchsorted(np.array(found.word_ids, dtype=np.int64), np.arange(len(parts) + 1))
        ids = np.array(found.ids, dtype="<u4").tobytes()
        self.known |= {part: ids[a:b] for part, a, b in zip(parts, ends[:-1].tolist(), ends[1:].tolist())}
        self.size += 150 * len(parts) + sum(map(len, parts)) + len(ids)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit numbers."""
        split = [self._split(text) for text in texts]
        if self.size > KEPT_BYTES:
            self.known, self.size = {}, 0
        if new := set().union(*split).difference(self.known):
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's token ids and an `END_OF_TEXT`, cut into pieces of at most ``max_tokens``.

    ``doc_id, piece`` (from 0), ``start`` (the document's ids before it),
    ``length, ids`` (little-endian unsigned 32-bit numbers).  A NULL or empty
    text is one piece that holds only the `END_OF_TEXT`.  Rows without an id or
    under a repeated one are documents like others.
    """
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                rows, starts, ids = [], [], []
                for row, found in enumerate(encoder.encode(part.column("text").to_pylist())):
                    found += end
                    cuts = range(0, len(found), 4 * max_tokens)
                    rows += [row] * len(cuts)
                    starts += cuts
                    ids += [found[at : at + 4 * max_tokens] for at in cuts]
                begin = np.array(starts, dtype=np.int64) // 4
                columns = [part.column("doc_id").take(pa.array(rows)), pa.array((begin // max_tokens).astype(np.int32)), pa.array(begin)]
                columns += [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return text_rows(docs).withColumn("text", F.col("text").cast("binary")).mapInArrow(cut, PIECES_SCHEMA)


def fullest_sequences(counts: dict[int, int], size: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths and how often each is used, until no piece is left.

    ``counts``: pieces of each length from 1 to ``size``.  A combination holds
    the longest piece left at its time and is the fullest one that does.
    """
    left = {length: counts[length] for length in sorted(counts, reverse=True) if counts[length]}
    out = []
    while left:
        longest = next(iter(left))
        room = size - longest
        sums, steps, mask = 1, [], (1 << room + 1) - 1
        for length, count in left.items():
            copies, more = min(count - (length == longest), room // length), 1
            while copies and not sums >> room:
                # Parts of 1, 2, 4, ... pieces and a rest make up every number of copies.
                more = min(more, copies)
                steps.append((length, more, sums))
                sums |= sums << length * more & mask
                copies -= more
                more *= 2
            if sums >> room:
                break
        filled = sums.bit_length() - 1
        used = {longest: 1}
        for length, more, before in reversed(steps):
            if not before >> filled & 1:
                used[length] = used.get(length, 0) + more
                filled -= length * more
        times = min(left[length] // n for length, n in used.items())
        out.append((used, times))
        for length, n in used.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return out


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences of ``size`` tokens as the method finds.

    Needs the column ``length`` (1 to ``size``) and keeps all others.  Sequences
    are numbered from 0, and their pieces follow each other from offset 0
    without gaps.  An empty table gives an empty one.
    """
    # The row number begins with that of the task.
    number = F.monotonically_increasing_id()
    rows = stored(pieces.select(F.struct("*").alias("row"), F.col("length").cast("long").alias("length"), number.alias("number")), "pieces")
    rows = rows.withColumn("task", F.shiftright("number", 33))
    shares = stored(rows.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    # At most one row for each length.
    counts = {r["length"]: r["n"] for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= size:
        raise ValueError(f"pieces must have 1 to {size} tokens")

    # A span: the numbers of one length that one combination uses, `each` of them in every one of its sequences.
    spans, taken, sequences = [], dict.fromkeys(counts, 0), 0
    for used, times in fullest_sequences(counts, size):
        offset = 0
        for length, each in used.items():
            spans.append((length, taken[length], times, sequences, offset))
            taken[length] += each * times
            offset += each * length
        sequences += times
    span_length, span_first, span_times, span_sequence, span_offset = np.array(sorted(spans), dtype=np.int64).reshape(-1, 5).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = np.asarray(batch.column("length")), np.asarray(batch.column("nth"))
            sequence, offset = np.empty(len(nth), dtype=np.int64), np.empty(len(nth), dtype=np.int64)
            for value in np.unique(length):
                at = length == value
                a, b = np.searchsorted(span_length, (value, value + 1))
                span = a + np.searchsorted(span_first[a:b], nth[at], side="right") - 1
                slot, copy = np.divmod(nth[at] - span_first[span], span_times[span])
                sequence[at] = span_sequence[span] + copy
                offset[at] = span_offset[span] + slot * value
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sequence), pa.array(offset)], ["row", "sequence_id", "offset"])

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    in_task = F.row_number().over(Window.partitionBy("length", "task").orderBy("number")) - 1
    numbered = rows.withColumn("in_task", in_task).join(shares.select("length", "task", before.alias("before")), ["length", "task"])
    numbered = numbered.select("row", "length", (F.col("in_task") + F.col("before")).alias("nth"))
    schema = StructType([numbered.schema["row"], StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return numbered.mapInArrow(place, schema).select("row.*", "sequence_id", "offset")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids, starts``: each sequence's token ids, and where its pieces start in them."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("parts").to_pylist()
            ids = [np.frombuffer(b"".join(x["ids"] for x in row), dtype="<u4").astype(np.int32) for row in parts]
            columns = [batch.column("sequence_id"), pa.array(ids, pa.list_(pa.int32())), pa.array([[x["offset"] for x in row] for row in parts], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["sequence_id", "ids", "starts"])

    return parts.mapInArrow(join, "sequence_id long, ids array<int>, starts array<long>")


def tokenizer_file(path: str | None = None) -> str:
    """A tokenizer's file; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens: a row for each piece, with the CRC-32 of its ids."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file())
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
