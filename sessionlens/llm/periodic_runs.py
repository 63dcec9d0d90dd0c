"""Stretches of a text that repeat a few words over and over, found from Lyndon words.

A run is a longest stretch of words in which words ``period`` apart are equal,
``period`` being the smallest such number.  Every run holds a Lyndon word (one
smaller than all its own endings) of its period's length, either under some
order of the words or under the reverse order, and that word is the longest
Lyndon word at its place.

1. Words that occur too rarely to be in a run cut the text into stretches.
2. `lyndon_lengths` finds the longest Lyndon word at every place by the first
   phase of Baier's suffix sorter: places are grouped by the Lyndon word known
   to start there, and groups are handled from the greatest down.  A handled
   group lengthens the words of the nearest unhandled places before it.
3. Each Lyndon word that is followed by itself is extended to both sides by
   longest common extensions, which gives its run.

A text is the work of one task, in time close to linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.tables import text_rows
from sessionlens.llm.words import slices

MIN_WORDS = 6
MIN_PERIODS = 4

RUNS_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
_RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place of an array of numbers."""
    values, group = np.unique(codes, return_inverse=True)
    order = np.argsort(group, kind="stable")
    members = [x.tolist() for x in np.split(order, np.cumsum(np.bincount(group))[:-1])]
    group, size = group.tolist(), [1] * len(values)
    # Groups are linked by rank, since new ones arise between others.
    above, below = [*range(1, len(values)), -1], list(range(-1, len(values) - 1))
    # A place before each place; between the two, all places are handled.
    before = list(range(-1, len(codes) - 1))
    handled = bytearray(len(codes))
    lengths = [0] * len(codes)
    top = len(values) - 1
    while top >= 0:
        length = size[top]
        own = [i for i in members[top] if group[i] == top]
        for i in own:
            lengths[i] = length
            handled[i] = 1
        repeats: dict[int, int] = {}
        for i in own:
            at = before[i]
            while at >= 0 and handled[at]:
                far = before[at]
                if far >= 0 and handled[far]:
                    before[at] = before[far]
                at = far
            before[i] = at
            if at >= 0:
                repeats[at] = repeats.get(at, 0) + 1
        # A place followed by more copies of the handled word ranks higher.
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in repeats.items():
            moved.setdefault((-times, group[i]), []).append(i)
        for (times, old), places in sorted(moved.items()) if len(moved) > 1 else moved.items():
            new, high = len(size), above[old]
            size.append(size[old] - times * length)
            members.append(places)
            above.append(high)
            below.append(old)
            above[old] = new
            if high >= 0:
                below[high] = new
            for i in places:
                group[i] = new
        top = below[top]
    return np.array(lengths, dtype=np.int64)


class Extensions:
    """How far two places of an array go on alike, to the right or to the left.

    Level ``k`` names each stretch of ``2**k`` values, equal stretches alike.
    """

    def __init__(self, codes: np.ndarray):
        self.names = [codes.astype(np.int64)]
        while (width := 1 << len(self.names)) <= len(codes) // 2:
            last = self.names[-1]
            pairs = last[: -width // 2] * (int(last.max()) + 1) + last[width // 2 :]
            self.names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64))

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Values alike from ``a`` and ``b`` (greater than ``a``) on."""
        total = np.zeros(len(a), dtype=np.int64)
        for k in [*range(len(self.names))[::-1]]:
            names, again = self.names[k], True
            while again:
                one, two = a + total, b + total
                fits = two < len(names)
                fits[fits] = names[one[fits]] == names[two[fits]]
                total[fits] += 1 << k
                # Only the widest stretches can follow each other.
                again = k == len(self.names) - 1 and fits.any()
        return total

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Values alike before ``a`` (less than ``b``) and ``b``."""
        total = np.zeros(len(a), dtype=np.int64)
        for k in [*range(len(self.names))[::-1]]:
            names, again = self.names[k], True
            while again:
                one, two = a - total - (1 << k), b - total - (1 << k)
                fits = one >= 0
                fits[fits] = names[one[fits]] == names[two[fits]]
                total[fits] += 1 << k
                again = k == len(self.names) - 1 and fits.any()
        return total


def _stretch_runs(codes: np.ndarray, min_words: int, min_periods: int) -> np.ndarray:
    """Runs of an array of numbers as rows ``(start, length, period)``, sorted by start, then period."""
    codes = np.unique(codes, return_inverse=True)[1]
    found, extensions = [], None
    for ordered in (codes, codes.max() - codes):
        lengths = lyndon_lengths(ordered)
        place = np.flatnonzero(np.arange(len(codes)) + 2 * lengths <= len(codes))
        # The word is followed by itself.
        place = place[(lengths[place + lengths[place]] == lengths[place]) & (codes[place + lengths[place]] == codes[place])]
        if not len(place):
            continue
        extensions = extensions or Extensions(codes)
        period = lengths[place]
        start = place - extensions.left(place, place + period)
        length = place + period + extensions.right(place, place + period) - start
        found.append(np.stack([start, length, period], axis=1)[length >= np.maximum(min_words, min_periods * period)])
    if not found:
        return np.empty((0, 3), dtype=np.int64)
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def find_runs(words: list[bytes], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """All runs of at least ``min_words`` words and ``min_periods`` (3 or more) periods: rows ``(start, length, period)``."""
    if min_periods < 3:
        raise ValueError("min_periods must be 3 or more")
    known: dict[bytes, int] = {}
    codes = np.array([known.setdefault(word, len(known)) for word in words], dtype=np.int64)
    # Every word of a run occurs once in each of its periods.
    often = np.bincount(codes, minlength=1)[codes] >= min_periods
    edges = np.flatnonzero(np.diff(np.concatenate([[False], often, [False]])))
    found = []
    for start, end in edges.reshape(-1, 2).tolist():
        if end - start >= max(min_words, min_periods):
            runs = _stretch_runs(codes[start:end], min_words, min_periods)
            runs[:, 0] += start
            found.append(runs)
    return np.concatenate(found) if found else np.empty((0, 3), dtype=np.int64)


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``doc_id``, the ``runs`` of each text, and the ``text`` with only the first period of each.

    Words are what ``[\\x20\\x09-\\x0D]`` separates, and count as they are
    written.  ``runs`` are sorted by ``start`` (the number of the first word,
    from 0), then ``period``.  A word goes if any run has it after its first
    period; the others are joined by one space.  A NULL, empty or blank text
    has no runs and becomes an empty text.  There is one row for each row of
    ``docs``, also without an id or under a repeated one.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                runs, texts, ends = [], [], [0]
                for text in part.column("text").to_pylist():
                    words = text.split()
                    found = find_runs(words, min_words, min_periods)
                    if len(found):
                        gone = np.zeros(len(words) + 1, dtype=np.int64)
                        np.add.at(gone, found[:, 0] + found[:, 2], 1)
                        np.add.at(gone, found[:, 0] + found[:, 1], -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
                    runs.append(found)
                    ends.append(ends[-1] + len(found))
                    texts.append(b" ".join(words))
                rows = pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(runs).T], fields=list(_RUNS_TYPE.value_type))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])

    return text_rows(docs).withColumn("text", F.col("text").cast("binary")).mapInArrow(find, RUNS_SCHEMA)


def run_report(found: DataFrame) -> DataFrame:
    """One row for each row of `repeated_runs`: its number of runs, its longest run, and digests of all runs and of the text.

    Among runs of equal length, the one with the smallest start counts, then
    the one with the smallest period; it is NULL for texts without runs.
    ``exponent_milli`` is the number of periods in it, in thousandths.
    """
    ranked = F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")))
    longest = found.withColumn("longest", F.array_max(ranked))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[x].cast("string") for x in ("start", "length", "period")]), F.lit("\n")))
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
