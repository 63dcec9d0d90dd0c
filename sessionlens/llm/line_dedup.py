"""Removal of lines that many documents share, kept reversible as documents come and go.

A line's key is the line without ``[\\x20\\x09-\\x0D]`` at its ends and with A-Z
lower-cased.  A `LineIndex` holds two tables:

* ``counts``: for every key, the number of documents that hold it (exact
  reference counts, under a 128-bit digest).  Adding documents adds to the
  counts and removing documents subtracts from them, so the index always
  equals one built from the documents that remain.
* ``filters``: for each shard of the digests, a cuckoo filter of the keys that
  enough documents share.  A key that gains or loses that standing is inserted
  into or deleted from its shard's filter.

Cleaning reads the documents once, without a shuffle: each task asks the
filters about its lines.  A cuckoo filter never misses a key that it holds;
the few other keys that it wrongly reports are found beforehand, by asking the
filters about every counted key, and are passed along as exceptions.  Filters
and exceptions are sent to the tasks only up to ``max_filter_bytes``; beyond
that, lines meet the counts in a join, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionlens.llm.tables import stored, text_rows
from sessionlens.llm.words import slices
from sessionlens.sources.tables import read_table

EDGES = b" \t\n\x0b\x0c\r"

# Cuckoo filter layout: slots per bucket, and evictions before a filter counts as full.
SLOTS = 4
MAX_EVICTIONS = 500

COUNTS_SCHEMA = "shard int, digest binary, n_docs long"
FILTERS_SCHEMA = "shard int, slots binary"
CLEANED_SCHEMA = "text string, n_lines long, n_dropped long"


class CuckooFilter:
    """A set of 128-bit digests kept as 32-bit fingerprints; supports deletion, never misses a member."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, SLOTS)
        self.mask = np.uint64(len(self.slots) - 1)

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(1, int(np.ceil(np.log2(max(keys, 1) / (SLOTS * 0.8)))))
        return cls(np.zeros(buckets * SLOTS, dtype=np.uint32))

    @staticmethod
    def _halves(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = digests.view(np.uint64).reshape(-1, 2)
        prints = (pairs[:, 1] >> np.uint64(32)).astype(np.uint32)
        return pairs[:, 0], np.maximum(prints, np.uint32(1))

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return (bucket ^ (prints.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20))) & self.mask

    def holds(self, digests: np.ndarray) -> np.ndarray:
        """For each 16-byte digest, whether the filter may hold it (always true for members)."""
        first, prints = self._halves(digests)
        one = first & self.mask
        two = self._other(one, prints)
        wanted = prints[:, None]
        return (self.slots[one] == wanted).any(axis=1) | (self.slots[two] == wanted).any(axis=1)

    def insert(self, digests: np.ndarray) -> bool:
        """Add digests; False when the filter is too full and must be built anew."""
        first, prints = self._halves(digests)
        for bucket, mark in zip(first & self.mask, prints):
            for turn in range(MAX_EVICTIONS):
                free = np.flatnonzero(self.slots[bucket] == 0)
                if len(free):
                    self.slots[bucket, free[0]] = mark
                    break
                if turn:  # both buckets are full: move one fingerprint on to its other bucket
                    slot = turn % SLOTS
                    mark, self.slots[bucket, slot] = self.slots[bucket, slot], mark
                bucket = self._other(np.asarray(bucket), np.asarray(mark))
            else:
                return False
        return True

    def delete(self, digests: np.ndarray) -> None:
        """Remove digests that were inserted before."""
        first, prints = self._halves(digests)
        for one, two, mark in zip(first & self.mask, self._other(first & self.mask, prints), prints):
            for bucket in (one, two):
                found = np.flatnonzero(self.slots[bucket] == mark)
                if len(found):
                    self.slots[bucket, found[0]] = 0
                    break


def line_keys(text: bytes) -> list[bytes]:
    """The key of each line of a text; an empty text is one empty line."""
    return [line.strip(EDGES).lower() for line in text.split(b"\n")]


def _digests(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, 16)


def _shards(digests: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each digest, from bits that neither bucket nor fingerprint use."""
    return ((digests.view(np.uint64).reshape(-1, 2)[:, 1] & np.uint64(0xFFFFFFFF)) % np.uint64(shards)).astype(np.int32)


def _counts(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (min_chars <= 1 or len(key.decode("utf-8", "replace")) >= min_chars)


def _document_keys(docs: DataFrame, min_chars: int, shards: int) -> DataFrame:
    """``(shard, digest, n_docs)`` per task batch: the keys of its documents, once a document, already added up."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            counts: dict[bytes, int] = {}
            for text in part.column("text").to_pylist():
                for key in set(line_keys(text)):
                    if _counts(key, min_chars):
                        digest = xxhash.xxh3_128_digest(key)
                        counts[digest] = counts.get(digest, 0) + 1
            digests = np.frombuffer(b"".join(counts), dtype=np.uint8).reshape(-1, 16)
            columns = [pa.array(_shards(digests, shards)), pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "digest", "n_docs"])

    added = text_rows(docs).select(F.col("text").cast("binary").alias("text")).mapInArrow(keys, COUNTS_SCHEMA)
    return added.groupBy("shard", "digest").agg(F.sum("n_docs").alias("n_docs"))


def _build_filters(shared: DataFrame) -> DataFrame:
    """One cuckoo filter per shard, from ``(shard, digest)`` rows with distinct digests."""

    def build(table: pa.Table) -> pa.Table:
        digests = _digests(table.column("digest"))
        size = len(digests)
        built = CuckooFilter.sized(size)
        while not built.insert(digests):
            size *= 2
            built = CuckooFilter.sized(size)
        return pa.table({"shard": table.column("shard")[:1], "slots": pa.array([built.slots.tobytes()], pa.binary())})

    return shared.select("shard", "digest").groupBy("shard").applyInArrow(build, FILTERS_SCHEMA)


def _change_filters(filters: DataFrame, changes: DataFrame) -> DataFrame:
    """Filters after ``(shard, digest, shared)`` changes; ``slots`` is NULL where a filter became too full."""

    def change(old: pa.Table, new: pa.Table) -> pa.Table:
        if not old.num_rows:
            return pa.table({"shard": new.column("shard")[:1], "slots": pa.array([None], pa.binary())})
        held = CuckooFilter(np.frombuffer(old.column("slots")[0].as_py(), dtype=np.uint32).copy())
        fits = True
        if new.num_rows:
            gained = np.asarray(new.column("shared"))
            digests = _digests(new.column("digest"))
            held.delete(digests[~gained])
            fits = held.insert(digests[gained])
        return pa.table({"shard": old.column("shard"), "slots": pa.array([held.slots.tobytes() if fits else None], pa.binary())})

    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(change, FILTERS_SCHEMA)


@dataclass(frozen=True)
class LineIndex:
    """Reference counts of line keys and cuckoo filters of the shared ones; every change gives a new index.

    ``min_docs``: documents that must hold a key before its lines go.
    ``min_chars``: shorter keys are never counted, so their lines always stay.
    """

    counts: DataFrame
    filters: DataFrame
    min_docs: int
    min_chars: int
    shards: int

    @classmethod
    def build(cls, docs: DataFrame, min_docs: int = 10, min_chars: int = 1, shards: int = 64) -> LineIndex:
        """Count the lines of ``docs`` (columns ``doc_id``, ``text``; one row a document)."""
        counts = stored(_document_keys(docs, min_chars, shards), "line-counts")
        filters = stored(_build_filters(counts.where(F.col("n_docs") >= min_docs)), "line-filters")
        return cls(counts, filters, min_docs, min_chars, shards)

    def add(self, docs: DataFrame) -> LineIndex:
        """The index after documents arrived."""
        return self._changed(docs, 1)

    def remove(self, docs: DataFrame) -> LineIndex:
        """The index after documents that it counted were deleted."""
        return self._changed(docs, -1)

    def _changed(self, docs: DataFrame, sign: int) -> LineIndex:
        new = _document_keys(docs, self.min_chars, self.shards).withColumn("change", F.col("n_docs") * sign).drop("n_docs")
        old = self.counts.withColumnRenamed("n_docs", "old")
        both = old.join(new, ["shard", "digest"], "full").select(
            "shard",
            "digest",
            (F.coalesce("old", F.lit(0)) + F.coalesce("change", F.lit(0))).alias("n_docs"),
            (F.coalesce("old", F.lit(0)) >= self.min_docs).alias("was_shared"),
        )
        both = stored(both, "line-counts")
        shared = F.col("n_docs") >= self.min_docs
        changes = both.where(shared != F.col("was_shared")).select("shard", "digest", shared.alias("shared"))
        changed = stored(_change_filters(self.filters, changes), "line-filters")
        counts = both.where("n_docs > 0").select("shard", "digest", "n_docs")
        full = changed.where("slots IS NULL").select("shard")
        anew = _build_filters(counts.where(shared).join(full, "shard", "left_semi"))
        filters = stored(changed.where("slots IS NOT NULL").unionByName(anew), "line-filters")
        return LineIndex(counts, filters, self.min_docs, self.min_chars, self.shards)

    def clean(self, docs: DataFrame, max_filter_bytes: int = 64 << 20) -> DataFrame:
        """``docs`` without their shared lines: ``doc``, ``text``, ``n_lines``, ``n_dropped``, a row for each row.

        ``doc`` holds the row's columns other than ``text``, unchanged.

        Lines that stay keep their order and are joined by ``\\n``; an empty
        or NULL text is one empty line.
        """
        size = self.filters.agg(F.sum(F.length("slots"))).first()[0] or 0
        if size <= max_filter_bytes:
            held = {r["shard"]: r["slots"] for r in self.filters.collect()}
            wrong = self._wrongly_held(held)
            if wrong.limit(max_filter_bytes // 64).count() < max_filter_bytes // 64:
                return self._clean_by_filter(docs, held, {bytes(r["digest"]) for r in wrong.collect()})
        return self._clean_by_join(docs)

    def _wrongly_held(self, held: dict[int, bytes]) -> DataFrame:
        """Counted keys that a filter reports although too few documents share them."""
        sent = self.counts.sparkSession.sparkContext.broadcast(held)
        shards = self.shards

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = _filters(sent.value)
            for batch in batches:
                yield batch.filter(pa.array(_held(filters, _digests(batch.column("digest")), shards)))

        return self.counts.where(F.col("n_docs") < self.min_docs).select("digest").mapInArrow(ask, "digest binary")

    def _clean_by_filter(self, docs: DataFrame, held: dict[int, bytes], exceptions: set[bytes]) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast((held, exceptions))
        rows = _as_bytes(docs)
        min_chars, shards = self.min_chars, self.shards

        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slots, wrong = sent.value
            filters = _filters(slots)
            for part in (part for batch in batches for part in slices(batch, "text")):
                texts = part.column("text").to_pylist()
                keys = [line_keys(t) for t in texts]
                flat = [k for ks in keys for k in ks]
                digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, flat)), dtype=np.uint8).reshape(-1, 16)
                dropped = _held(filters, digests, shards)
                for i in np.flatnonzero(dropped):
                    dropped[i] = _counts(flat[i], min_chars) and digests[i].tobytes() not in wrong
                yield _kept_lines(part, texts, dropped, [len(ks) for ks in keys])

        return rows.mapInArrow(clean, _cleaned_schema(rows))

    def _clean_by_join(self, docs: DataFrame) -> DataFrame:
        shared = self.counts.where(F.col("n_docs") >= self.min_docs).select("digest")
        rows = _as_bytes(docs).withColumn("row", F.monotonically_increasing_id())
        rows = stored(rows, "line-rows")

        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
                    digests = [xxhash.xxh3_128_digest(k) for k in set(line_keys(text)) if _counts(k, min_chars)]
                    yield pa.RecordBatch.from_arrays([pa.array([row] * len(digests), pa.int64()), pa.array(digests, pa.binary())], ["row", "digest"])

        min_chars = self.min_chars
        lines = rows.select("row", "text").mapInArrow(keys, "row long, digest binary")
        gone = lines.join(shared, "digest").groupBy("row").agg(F.collect_list("digest").alias("gone"))

        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, dropped, sizes = batch.column("text").to_pylist(), [], []
                for text, digests in zip(texts, batch.column("gone").to_pylist()):
                    out, found = set(digests or ()), line_keys(text)
                    dropped += [xxhash.xxh3_128_digest(k) in out for k in found]
                    sizes.append(len(found))
                yield _kept_lines(batch, texts, np.array(dropped, dtype=bool), sizes)

        return rows.join(gone, "row", "left").select("doc", "text", "gone").mapInArrow(clean, _cleaned_schema(rows))


def _as_bytes(docs: DataFrame) -> DataFrame:
    """``doc``, a struct of all columns but the text, and ``text`` as bytes."""
    others = F.struct(*[docs[name] for name in docs.columns if name != "text"])
    return docs.select(others.alias("doc"), F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"))


def _cleaned_schema(rows: DataFrame) -> StructType:
    return StructType([rows.schema["doc"], *StructType.fromDDL(CLEANED_SCHEMA)])


def _filters(slots: dict[int, bytes]) -> dict[int, CuckooFilter]:
    return {shard: CuckooFilter(np.frombuffer(x, dtype=np.uint32)) for shard, x in slots.items()}


def _held(filters: dict[int, CuckooFilter], digests: np.ndarray, shards: int) -> np.ndarray:
    """For each digest, whether its shard's filter reports it."""
    found = np.zeros(len(digests), dtype=bool)
    if len(digests):
        shard = _shards(digests, shards)
        order = np.argsort(shard, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            if (asked := filters.get(int(shard[rows[0]]))) is not None:
                found[rows] = asked.holds(digests[rows])
    return found


def _kept_lines(batch: pa.RecordBatch, texts: list[bytes], dropped: np.ndarray, sizes: list[int]) -> pa.RecordBatch:
    ends = np.cumsum(sizes, dtype=np.int64)
    kept = []
    for text, end, size in zip(texts, ends, sizes):
        gone = dropped[end - size : end]
        kept.append(b"\n".join(line for line, x in zip(text.split(b"\n"), gone) if not x) if gone.any() else text)
    n_dropped = [int(dropped[e - s : e].sum()) for e, s in zip(ends, sizes)]
    columns = [batch.column("doc"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(n_dropped, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["doc", "text", "n_lines", "n_dropped"])


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` without the lines that ten or more documents share.

    One row per document: ``doc_id``, ``n_lines`` before and ``n_dropped``
    lines removed, and the SHA-256 of the text that stays.
    """
    docs = read_table(spark, data_dir, "documents")
    cleaned = LineIndex.build(docs, min_docs=10, min_chars=1).clean(docs)
    return cleaned.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
