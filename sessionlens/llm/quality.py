"""Quality scores learned from preference pairs, in the manner of Bradley and Terry.

Every document has a worth; of two documents, the better one is preferred with
a probability that is the logistic function of the difference of their worths.
A worth is a sum over features of the text, each cut into steps at quantiles,
so learning is logistic regression on differences of features, over pairs of a
well and a badly labelled document.

The worth below which a document is rejected is a quantile of the worths of
the labelled documents: the share of bad labels.  Scores are worths moved onto
0 to 1 so that this limit lies at `LIMIT`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import words
from sessionlens.llm.tables import stored, text_rows
from sessionlens.sources.tables import read_table

LIMIT = 0.3

# Labelled documents and preference pairs that the worth is learned from, at most.
MAX_LABELLED = 20_000
PAIRS = 60_000
STEPS = 12
RIDGE = 3.0

_CLASSES = {
    "upper": [*range(0x41, 0x5B)],
    "digit": [*range(0x30, 0x3A)],
    "stop": [ord(c) for c in ".,;:?"],
    "symbol": [ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"],
    "quote": [ord(c) for c in "\"'()-"],
    "line": [0x0A],
}
FEATURES = (*_CLASSES, "length", "words", "word_length", "distinct", "commonest", "repeats", "long_words", "symbol_words")


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of `FEATURES` per text; an empty text has zeros."""
    data, starts = words.text_bytes(texts)
    size = np.diff(starts).astype(float)
    hashes, begins, ends, first = words.hash_words(data, starts)

    def total(mask: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(mask, dtype=np.int64)][cuts]).astype(float)

    masks = {name: np.isin(np.arange(256), codes)[data] for name, codes in _CLASSES.items()}
    columns = [_share(total(mask, starts), size) for mask in masks.values()]
    n = np.diff(first).astype(float)
    lengths = (ends - begins).astype(float)
    symbols = np.r_[0, np.cumsum(masks["symbol"], dtype=np.int64)]
    distinct, commonest = np.zeros(len(n)), np.zeros(len(n))
    for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
        if b > a:
            counts = np.unique(hashes[a:b], return_counts=True)[1]
            distinct[i], commonest[i] = len(counts), counts.max()
    again = np.r_[False, hashes[1:] == hashes[:-1]] if len(hashes) else np.empty(0, bool)
    columns += [np.log1p(size), np.log1p(n), _share(total(lengths, first), n), _share(distinct, n), _share(commonest, n)]
    columns += [_share(total(x, first), n) for x in (again, lengths > 12, symbols[ends] > symbols[begins])]
    return np.stack(columns, axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Steps of each feature, the worth of each step, and the worth at which documents are rejected."""

    steps: np.ndarray
    worths: np.ndarray
    cut: float

    def _onto_steps(self, features: np.ndarray) -> np.ndarray:
        columns = [(features[:, [i]] >= steps).astype(float) for i, steps in enumerate(self.steps)]
        return np.concatenate(columns, axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1; `LIMIT` and more is good."""
        worth = self._onto_steps(features) @ self.worths - self.cut
        return 1 / (1 + np.exp(-np.clip(worth + np.log(LIMIT / (1 - LIMIT)), -500, 500)))

    @classmethod
    def fit(cls, features: np.ndarray, good: np.ndarray, seed: int = 0) -> QualityModel:
        """Learn from labelled documents; without both labels every document gets the same passing score."""
        steps = np.quantile(features, np.linspace(0, 1, STEPS + 1)[1:-1], axis=0).T if len(features) else np.zeros((len(FEATURES), STEPS - 1))
        flat = cls(steps, np.zeros(steps.size), -1.0)
        if good.all() or not good.any():
            return flat
        rng = np.random.default_rng(seed)
        x = flat._onto_steps(features)
        better, worse = (rng.choice(np.flatnonzero(side), PAIRS) for side in (good, ~good))
        difference = x[better] - x[worse]
        worths = np.zeros(x.shape[1])
        for _ in range(12):  # Newton's method on the logistic loss
            chance = 1 / (1 + np.exp(-difference @ worths))
            slope = difference.T @ (1 - chance) - RIDGE * worths
            curve = (difference * (chance * (1 - chance))[:, None]).T @ difference + RIDGE * np.eye(len(worths))
            worths = worths + np.linalg.solve(curve, slope)
        return cls(steps, worths, float(np.quantile(x @ worths, (~good).mean())))


def document_features(docs: DataFrame) -> DataFrame:
    """``doc_id, features`` for every row, in one pass over the texts."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                rows = text_features(part.column("text")).tolist()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    return text_rows(docs).mapInArrow(make, "doc_id long, features array<double>")


def learn(features: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on labelled documents (``doc_id, quality``): all, or `MAX_LABELLED` picked by a hash of their ids."""
    labelled = features.join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
    rows = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED).select("features", "quality").collect()
    x = np.array([r["features"] for r in rows], dtype=float).reshape(-1, len(FEATURES))
    return QualityModel.fit(x, np.array([r["quality"] == 1 for r in rows], dtype=bool))


def scores(features: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row of features."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column("features").flatten()).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    return features.select("doc_id", "features").mapInArrow(rate, "doc_id long, score double")


def good_documents(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores `LIMIT` or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, text_column):
                yield part.filter(pa.array(model.score(text_features(part.column(text_column))) >= LIMIT))

    return docs.mapInArrow(keep, docs.schema)


def training_labels(labels: DataFrame) -> DataFrame:
    """Four fifths of the labels; the rest, told by a checksum of the id, stay for measuring."""
    return labels.where(~held_out())


def held_out():
    """Whether a ``doc_id`` belongs to the fifth that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of ``documents``: ``doc_id, held_out, score, predicted``."""
    features = stored(document_features(read_table(spark, data_dir, "documents")), "quality-features")
    model = learn(features, training_labels(read_table(spark, data_dir, "labels")))
    predicted = (F.col("score") >= LIMIT).cast("int")
    return scores(features, model).select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))
