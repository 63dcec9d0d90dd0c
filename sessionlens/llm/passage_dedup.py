"""Removal of passages that occur again later, by hashing lines and their sentences.

A text is cut at line breaks and, inside a line, after sentence ends, so that a
passage repeated in the middle of another paragraph is found as well.  Units
are compared by a 128-bit digest of their words, with A-Z lower-cased and
white space evened out.  Units of fewer than `MIN_WORDS` words are too common
to tell anything alone.  They are compared in runs: each unit together with
those after it, and with those before it, until the run has enough words.  A
short unit goes where any such run around it occurs again, so lists and verse
are found like prose.

Only digests travel: each is grouped over all documents to find its first
occurrence, by document id and then by place, and only digests that occur
again are joined back to their places.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.tables import stored, text_rows
from sessionlens.sources.tables import read_table

MIN_WORDS = 6

# A unit ends with a line, or after white space that follows a sentence end.
_UNIT = re.compile(r"[^\n.!?]*(?:[.!?]+(?![ \t])[^\n.!?]*)*[.!?]*[ \t]*\n?")

# A run's digest is two longs, and its `span` holds its start in the upper 32 bits and its end in the lower ones.
# `starts` and `ends` of its short units count from the run's start; both are NULL for a unit that is a run alone.
RUNS_SCHEMA = "row long, doc_id long, high long, low long, span long, starts array<int>, ends array<int>"


def units(text: str) -> Iterator[tuple[list[bytes], int, int]]:
    """``(words, start, end)`` of each unit with words; offsets count characters."""
    for found in _UNIT.finditer(text):
        if words := found[0].encode().lower().split():
            yield words, found.start(), found.end()


def runs(text: str, min_words: int = MIN_WORDS) -> Iterator[tuple[bytes, int, int, list[int], list[int]]]:
    """``(digest, start, end, starts, ends)`` of each shortest run of units with at least ``min_words`` words.

    A run can lose no unit at its start, or none at its end, without falling
    below ``min_words``.  ``starts`` and ``ends`` are those of its short units,
    or of the long unit that is a run alone.
    """
    sizes, digests, starts, ends = [], [], [], []
    for words, start, end in units(text):
        sizes.append(len(words))
        digests.append(xxhash.xxh3_128_digest(b" ".join(words)))
        starts.append(start)
        ends.append(end)

    def told(i: int, j: int) -> tuple[bytes, int, int, list[int], list[int]]:
        if j - i == 1:
            return digests[i], starts[i], ends[i], starts[i:j], ends[i:j]
        # Only the first or the last unit of a longer run can be a long one.
        a, b = i + (sizes[i] >= min_words), j - (sizes[j - 1] >= min_words)
        return xxhash.xxh3_128_digest(b"".join(digests[i:j])), starts[i], ends[j - 1], starts[a:b], ends[a:b]

    first = total = 0
    for j, size in enumerate(sizes, 1):
        before = total
        total += size
        if total < min_words:
            continue
        # Longer runs that end here count if they need their last unit; the shortest one always does.
        while total - sizes[first] >= min_words:
            if before < min_words:
                yield told(first, j)
            total -= sizes[first]
            before -= sizes[first]
            first += 1
        yield told(first, j)


def _runs(docs: DataFrame, min_words: int) -> DataFrame:
    def columns(text: str) -> list[pa.Array]:
        digests, spans, starts, ends = [], [], [], []
        for digest, start, end, short_starts, short_ends in runs(text, min_words):
            alone = len(short_starts) == 1 and short_starts[0] == start and short_ends[0] == end
            digests.append(digest)
            spans.append(start << 32 | end)
            starts.append(None if alone else [at - start for at in short_starts])
            ends.append(None if alone else [at - start for at in short_ends])
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        offsets = [pa.array(column, pa.list_(pa.int32())) for column in (starts, ends)]
        return [pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()), pa.array(spans, pa.int64()), *offsets]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc, text in zip(batch.column("row"), batch.column("doc_id"), batch.column("text")):
                found = columns(text.as_py())
                places = [pa.repeat(row, len(found[0])), pa.repeat(doc, len(found[0]))]
                yield pa.RecordBatch.from_arrays(places + found, ["row", "doc_id", "high", "low", "span", "starts", "ends"])

    return text_rows(docs).withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, RUNS_SCHEMA)


def _start(span: str) -> Column:
    return F.shiftright(span, 32)


def _end(span: str) -> Column:
    return F.col(span).bitwiseAND(F.lit((1 << 32) - 1))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every unit told before, alone or in a run: ``doc_id, start, end, first_doc_id, first_start``.

    The first occurrence is the one with the smallest document id, then the
    smallest start; it stays and has no row.  A run that overlaps its own first
    occurrence is no repetition of it.  A unit in several repeated runs has one
    row, with its earliest first occurrence.  Offsets are those of the original
    text, in characters, the end excluded.  Texts that are NULL, empty or all
    their own have no row; rows without an id rank last.
    """
    places = stored(_runs(docs, min_words), "runs")
    digest = ["high", "low"]
    unnamed = F.col("doc_id").isNull().alias("unnamed")
    first = F.min(F.struct(unnamed, "doc_id", "span", "row", "starts")).alias("first")
    firsts = places.groupBy(*digest).agg(first, F.count("*").alias("times")).where("times > 1")
    later = F.struct(unnamed, "doc_id", _start("span")) > F.struct("first.unnamed", "first.doc_id", _start("first.span"))
    apart = (F.col("row") != F.col("first.row")) | (_start("span") >= _end("first.span"))
    again = places.join(firsts.select(*digest, "first"), digest).where(later & apart)

    # Whole runs travel to their document, where their units part; most are laid out like their first occurrence.
    moved = F.when(F.col("first.starts") != F.col("starts"), F.col("first.starts")).alias("moved")
    origin = [F.col("first.unnamed").alias("unnamed"), F.col("first.doc_id").alias("first_doc_id"), _start("first.span").alias("told")]
    again = again.select("row", "doc_id", "span", "starts", "ends", *origin, moved).repartition("row")
    units = F.arrays_zip(
        F.coalesce("starts", F.array(F.lit(0))).alias("start"),
        F.coalesce("ends", F.array((_end("span") - _start("span")).cast("int"))).alias("end"),
        F.coalesce("moved", "starts", F.array(F.lit(0))).alias("first_start"),
    )
    cut = again.select("row", "doc_id", _start("span").alias("at"), "unnamed", "first_doc_id", "told", F.inline(units))
    unit = [(F.col("at") + F.col(name)).alias(name) for name in ("start", "end")]
    first = F.struct("unnamed", "first_doc_id", (F.col("told") + F.col("first_start")).alias("first_start")).alias("first")
    found = cut.select("row", "doc_id", *unit, first).groupBy("row", "doc_id", "start", "end").agg(F.min("first").alias("first"))
    return found.select("doc_id", "start", "end", "first.first_doc_id", "first.first_start")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``doc_id, text`` with the given spans cut out; documents without spans are unchanged."""
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                at, kept = 0, []
                for span in gone or ():
                    kept.append(text[at : span["start"]])
                    at = span["end"]
                texts.append("".join(kept) + text[at:])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return text_rows(docs).join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, text string")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of ``documents`` that occurred before, with their places in the original texts."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
