"""Benchmark items inside training documents, found by BM25 search with block-max bounds.

The items form an inverted index; every passage of every document is a query
to it.  Items are ordered by the score that counts as a hit for them, half of
what an item scores against itself, and cut into blocks.  A block holds the
postings of its items, and for each of their words the highest weight (the
block maximum).  As in WAND, a block is only scored for a passage if the sum of
these maxima over the passage's words reaches the block's lowest limit; these
sums are taken over all passages of many documents at once, from the places of
the block's own words, so no item above its limit is missed and most text is
passed over at the speed of array arithmetic.

Retrieved items are then checked word by word: the passage must hold at least
half of the three-word runs of the question and half of those of the answer.  A
side of one or two words is a single run.  Items of fewer than `SHORT_WORDS`
words can't be told from chance by their parts, so each of their sides must
stand in the passage word for word.

Passages are at least twice as long as the items they look for and overlap by
half, so an item always lies whole in one of them.  Items are grouped by length
for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import words
from sessionlens.llm.tables import text_rows
from sessionlens.sources.tables import read_table

K1, B = 1.2, 0.75
HIT = 0.5
BLOCK_ITEMS = 16
RUN_WORDS = 3
SHORT_WORDS = 8

# Words of the items of one index, which goes to every task: about 40 MB.  Documents are read once for
# each index; the weights of words count all items, so it doesn't matter how these are spread.
INDEX_WORDS = 1_000_000

MATCHES_SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class Statistics:
    """What BM25 needs to know of all items: their number and mean length, and how many hold each word."""

    items: int
    mean_words: float
    words: np.ndarray
    holders: np.ndarray

    def weights(self, term: np.ndarray, times: np.ndarray, size: int) -> np.ndarray:
        """Weights of the distinct words of an item of ``size`` words."""
        holders = self.holders[np.searchsorted(self.words, term)]
        rarity = np.log(1 + (self.items - holders + 0.5) / (holders + 0.5))
        return rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * size / self.mean_words))


@dataclass(frozen=True)
class _Side:
    """Runs of ``size`` words of a question or an answer."""

    size: int
    runs: np.ndarray

    def overlap(self, passage: np.ndarray) -> float:
        """Share of the runs that a passage holds; an empty side is always held."""
        return float(np.isin(self.runs, words.shingles(passage, self.size)).mean()) if len(self.runs) else 1.0


@dataclass(frozen=True)
class _Item:
    item_id: int
    size: int
    terms: np.ndarray
    weights: np.ndarray
    question: _Side
    answer: _Side


@dataclass(frozen=True)
class _Block:
    """Postings of a few items: ``term`` counts within ``terms``, places in the group's vocabulary."""

    items: list[_Item]
    own: np.ndarray
    terms: np.ndarray
    highest: np.ndarray
    term: np.ndarray
    item: np.ndarray
    weight: np.ndarray

    def scores(self, passage: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        """Score of each of ``n`` passages for each item, from the distinct words of each passage."""
        weights = np.zeros((len(self.items), len(self.terms)))
        weights[self.item, self.term] = self.weight
        return np.stack([np.bincount(passage, of_item[term], n) for of_item in weights], axis=1) / self.own


@dataclass(frozen=True)
class _Group:
    """Index of items of similar length."""

    passage: int
    vocabulary: np.ndarray
    blocks: list[_Block]

    def search(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float, float, float]]:
        """``(text, item, score, question overlap, answer overlap)`` for every confirmed item of every passage."""
        at = np.searchsorted(self.vocabulary, hashes)
        at[at == len(self.vocabulary)] = 0
        known = np.flatnonzero(self.vocabulary[at] == hashes)
        # Texts are cut into half passages; two neighbours in a text make a passage.
        half = self.passage // 2
        n = -(-np.diff(first) // half)
        before = np.cumsum(n) - n
        text = np.repeat(np.arange(len(n)), n)
        start = first[:-1][text] + half * (np.arange(len(text)) - before[text])
        end = np.minimum(start + self.passage, first[1:][text])
        alone = (start > first[:-1][text]) & (end - start <= half)  # a last half is part of the passage before it
        follows = np.r_[text[1:] == text[:-1], False] if len(text) else np.empty(0, bool)
        # The halves that hold each word, one word after another.
        pairs = np.sort(at[known] * len(text) + np.searchsorted(start, known, side="right") - 1)
        pairs = pairs[np.flatnonzero(np.diff(pairs, prepend=-1))]
        cuts = np.searchsorted(pairs, np.arange(len(self.vocabulary) + 1) * len(text))
        half_of = pairs % max(len(text), 1)
        for block in self.blocks:
            size = cuts[block.terms + 1] - cuts[block.terms]
            ends = np.cumsum(size)
            held = half_of[np.arange(ends[-1]) + np.repeat(cuts[block.terms] - ends + size, size)]
            # Each word counts once in a half, so a sum over two halves is never below the passage's own.
            sums = np.bincount(held, np.repeat(block.highest, size), len(text))
            sums[:-1] += np.where(follows[:-1], sums[1:], 0)
            near = np.flatnonzero((sums >= HIT * block.own[0] - 1e-6) & ~alone & (sums > 0))
            if not len(near):
                continue
            # Distinct words of each passage that is left: those of its own half and of the next one.
            nth = np.full(len(text) + 1, -1)
            nth[near] = np.arange(len(near))
            term = np.repeat(np.arange(len(size)), size)
            earlier = np.where((held > 0) & follows[held - 1], nth[held - 1], -1)
            both = np.r_[nth[held], earlier] * len(size) + np.r_[term, term]
            both = np.unique(both[both >= 0])
            scores = block.scores(both // len(size), both % len(size), len(near))
            for k, j in np.argwhere(scores >= HIT - 1e-9):
                i, item = near[k], block.items[j]
                passage = hashes[start[i] : end[i]]
                question, answer = item.question.overlap(passage), item.answer.overlap(passage)
                if question >= HIT and answer >= HIT:
                    yield int(text[i]), item.item_id, float(scores[k, j]), question, answer


def _word_hashes(text: str) -> np.ndarray:
    return words.hash_words(*words.text_bytes(pa.array([text])))[0]


def _item(item_id: int, question: str | None, answer: str | None, known: Statistics) -> _Item:
    one, two = _word_hashes(question or ""), _word_hashes(answer or "")
    every = np.r_[one, two]
    short = len(every) < SHORT_WORDS
    if not len(two) and not short:
        one, two = one[: len(one) // 2], one[len(one) // 2 :]
    sides = []
    for side in (one, two):
        size = len(side) if short else min(RUN_WORDS, len(side))
        sides.append(_Side(size, words.shingles(side, size)))
    terms, times = np.unique(every, return_counts=True)
    return _Item(item_id, len(every), terms, known.weights(terms, times, len(every)), *sides)


def _block(items: list[_Item], vocabulary: np.ndarray) -> _Block:
    at = np.searchsorted(vocabulary, np.concatenate([x.terms for x in items]))
    weight = np.concatenate([x.weights for x in items])
    terms, term = np.unique(at, return_inverse=True)
    highest = np.zeros(len(terms))
    np.maximum.at(highest, term, weight)
    own = np.array([x.weights.sum() for x in items])
    return _Block(items, own, terms, highest, term, np.repeat(np.arange(len(items)), [len(x.terms) for x in items]), weight)


def build_index(rows: list[tuple[int, str | None, str | None]], known: Statistics) -> list[_Group]:
    """Index ``(item_id, question, answer)``; without an answer, the second half of a longer text stands for it."""
    items = sorted((_item(*row, known) for row in rows), key=lambda x: x.weights.sum())
    # Passages of fewer than 32 words would only cost time.
    width = lambda item: max(4, item.size.bit_length())
    groups = []
    for size in sorted({width(x) for x in items}):
        own = [x for x in items if width(x) == size]
        vocabulary = np.unique(np.concatenate([x.terms for x in own]))
        blocks = [_block(own[i : i + BLOCK_ITEMS], vocabulary) for i in range(0, len(own), BLOCK_ITEMS)]
        groups.append(_Group(2 << size, vocabulary, blocks))
    return groups


def _indexes(benchmark: DataFrame) -> Iterator[list[_Group]]:
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer")).distinct()
    letters = F.translate(F.concat_ws(" ", "text", "answer"), ascii_uppercase, ascii_lowercase)
    items = items.withColumn("held", F.regexp_extract_all(letters, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))).where(F.size("held") > 0)
    number, total = items.agg(F.count("*"), F.coalesce(F.sum(F.size("held")), F.lit(0))).first()
    parts = -(-total // INDEX_WORDS)
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text", "answer"), F.lit(max(parts, 1))))
    holders = items.select("part", F.explode(F.array_distinct("held")).alias("word")).groupBy("word")
    holders = holders.agg(F.count("*").alias("holders"), F.collect_set("part").alias("parts"))
    for part in range(parts):
        counted = holders.where(F.array_contains("parts", F.lit(part).cast("long"))).select("word", "holders").toArrow()
        hashes = _word_hashes("\n".join(counted.column("word").to_pylist()))
        order = np.argsort(hashes)
        known = Statistics(number, total / number, hashes[order], np.asarray(counted.column("holders"))[order])
        rows = items.where(F.col("part") == part).select("item_id", "text", "answer").collect()
        yield build_index([tuple(r) for r in rows], known)


def _found(part: pa.RecordBatch, column: str, index: list[_Group]) -> dict[tuple[int, int], tuple[float, float, float]]:
    """Best match of each text of a batch with each item."""
    hashes, _, _, first = words.hash_words(*words.text_bytes(part.column(column)))
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    for group in index if len(hashes) else ():
        for text, item, *match in group.search(hashes, first):
            best[text, item] = max(best.get((text, item), (0.0, 0.0, 0.0)), tuple(match))
    return best


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items in documents: ``doc_id, item_id, score, question_overlap, answer_overlap``.

    One row per document and item found in it, none for clean documents.
    ``benchmark`` has ``item_id``, ``text`` and, if known apart, ``answer``;
    without a question or an answer, the other side alone decides.  ``score``
    is the best passage's BM25 score over the item's own.

    NULL and empty texts hold nothing and are never found.  Documents without
    an id, or under a repeated one, are searched like others, each with rows of
    its own.  Repeated benchmark rows count once.
    """
    docs = text_rows(docs)
    out = docs.sparkSession.createDataFrame([], MATCHES_SCHEMA)
    for n, index in enumerate(_indexes(benchmark)):
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                at = 0
                for part in words.slices(batch, "text"):
                    rows = [(ids[at + text], item, *match) for (text, item), match in _found(part, "text", sent.value).items()]
                    at += part.num_rows
                    types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                    columns = [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, types)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = docs.mapInArrow(search, MATCHES_SCHEMA)
        out = out.unionByName(found) if n else found
    return out


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose ``text`` holds no benchmark item."""
    for index in _indexes(benchmark):
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in words.slices(batch, "text"):
                    clean = np.ones(part.num_rows, dtype=bool)
                    clean[[text for text, _ in _found(part, "text", sent.value)]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
