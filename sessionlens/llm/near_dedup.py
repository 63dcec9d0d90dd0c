"""Near-duplicate documents: HyperMinHash sketches, banding, estimation, then exact checks.

A document is the set of its word shingles.  Its sketch splits the hashed
shingles over `REGISTERS` buckets and keeps of each bucket's smallest hash only
the number of leading zeros and the first `MANTISSA_BITS` bits after them, 16
bits in all.  Empty buckets borrow from a filled one in a fixed random order,
so two sketches agree in a register with the sets' Jaccard similarity at any
size of document.

1. Documents with equal sets form a class; only its smallest id goes on.
2. Sketches are cut into bands of `BAND` registers.  At a similarity of 0.8,
   all bands differ for about 3 pairs in a million.
3. Within each band value, every document meets the smallest one.  Pairs that
   the sketches put near the limit are checked on their full shingle sets.
   Most copies are joined here, at one pair a document.
4. Where a band value still holds documents of several components, they meet
   in blocks of bounded size, with their full sets.  A block compares sketches
   across components, checks promising pairs exactly, and puts out only links
   that join two components: fewer than it has documents.

No step forms all pairs of a group of copies.  A candidate is dropped only if
the sizes of its sets rule the limit out, or if both sets are large and its
estimate lies more than six standard errors below the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import words
from sessionlens.llm.graph import components
from sessionlens.llm.tables import stored, text_rows
from sessionlens.sources.tables import read_table

REGISTERS = 256
MANTISSA_BITS = 10
BAND = 6
BANDS = REGISTERS // BAND

# Documents, and bytes of their shingle sets, in a block.
BLOCK_ROWS = 1024
BLOCK_BYTES = 16 << 20

# Pairs with a set of at most so many shingles are never judged by their sketches, which borrow many registers.
SMALL_SET = 400

# For each register, the order in which it looks for a filled one if it is empty.
_ORDER = np.argsort(np.random.default_rng(20).random((REGISTERS, REGISTERS)), axis=1).argsort(axis=1).astype(np.uint16)
_REST_BITS = 56


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a non-empty sorted array of distinct 64-bit hashes."""
    bucket = (shingles >> np.uint64(_REST_BITS)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    filled = bucket[first]
    smallest = (shingles[first] & np.uint64((1 << _REST_BITS) - 1)).astype(np.float64) + 1
    # A float's exponent counts the leading zeros; its first fraction bits are the mantissa.
    code = (smallest.view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1023 << MANTISSA_BITS)
    out = code.astype(np.uint16)
    if len(filled) < REGISTERS:
        borrowed = out[_ORDER[:, filled].argmin(axis=1)]
        borrowed[filled] = out
        out = borrowed
    return out


def estimate(equal: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less the chance that different minima look alike."""
    chance = 0.7213 * 2.0**-MANTISSA_BITS * n * m / (n + m) ** 2
    return (equal - chance) / (1 - chance)


def _may_reach(equal: np.ndarray, n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs with this share of equal registers and these set sizes need the exact check."""
    limit = percent / 100
    lowest = limit - 6 * (limit * (1 - limit) / REGISTERS) ** 0.5
    smaller, larger = np.minimum(n, m), np.maximum(n, m)
    return (100 * smaller >= percent * larger) & ((smaller <= SMALL_SET) | (estimate(equal, n, m) >= lowest))


def _sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Parts of the batches with the shingle set of each of their texts."""
    for batch in batches:
        for part in words.slices(batch, "text"):
            hashes, _, _, first = words.hash_words(*words.text_bytes(part.column("text")))
            yield part, [words.shingles(hashes[a:b], shingle_words) for a, b in zip(first[:-1], first[1:])]


def _sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, registers``; the last two are NULL for texts without words."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches, shingle_words):
            keys = [None if not len(s) else (np.bitwise_xor.reduce(words.mix(s + np.uint64(1))).tobytes() + s.sum(dtype=np.uint64).tobytes()) for s in sets]
            registers = [sketch(s).tobytes() if len(s) else None for s in sets]
            columns = [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), pa.array(registers, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "registers"])

    return docs.mapInArrow(make, "doc_id long, n_shingles long, set_key binary, registers binary")


def _shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches, shingle_words):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    return docs.mapInArrow(make, "node long, shingles binary")


def _both(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """``a, b`` with the value of either node as ``left`` and ``right``."""
    left = table.select(F.col("node").alias("a"), F.col(value).alias("left"))
    right = table.select(F.col("node").alias("b"), F.col(value).alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")


def _promising(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs that sizes and sketches don't rule out."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [batch.column(x).to_pylist() for x in ("left", "right")]
            codes = [np.frombuffer(b"".join(x["registers"] for x in side), np.uint16).reshape(-1, REGISTERS) for side in sides]
            n, m = (np.array([x["n_shingles"] for x in side], dtype=float) for side in sides)
            near = _may_reach((codes[0] == codes[1]).mean(axis=1), n, m, percent) if batch.num_rows else np.empty(0, bool)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    sides = nodes.select("node", F.struct("n_shingles", "registers").alias("sketch"))
    return _both(pairs, sides, "sketch").mapInArrow(keep, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs with ``100 * intersection >= percent * union`` on their full shingle sets."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = len(np.intersect1d(one, two, assume_unique=True))
                near.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return _both(pairs, sets, "shingles").mapInArrow(keep, "a long, b long")


def _across_components(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join the components which share a band value.

    ``members``: ``band, band_key, component, node, n_shingles, registers,
    shingles``.  A band value's rows are dealt into blocks; each pair of blocks
    is compared in one task, so no task needs more than two blocks in memory.  A
    pair that shares several bands is left to the first of them.
    """
    ratio = percent / 100
    size = F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") * 8 / BLOCK_BYTES)
    blocks = members.groupBy("band_key").agg(F.ceil(size).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = members.join(blocks, "band_key").withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("group", F.xxhash64("band_key", F.least("own", "other"), F.greatest("own", "other")))
    dealt = dealt.withColumn("across", F.col("own") != F.col("other"))
    dealt = dealt.select("group", "across", "own", "band", "component", "node", "n_shingles", "registers", "shingles")
    dealt = dealt.repartition("group").sortWithinPartitions("group", "node")

    def compare(rows: pa.Table) -> tuple[list, list]:
        component, node, size, own = (np.asarray(rows.column(x)) for x in ("component", "node", "n_shingles", "own"))
        band, across = rows.column("band")[0].as_py(), rows.column("across")[0].as_py()
        codes = np.frombuffer(b"".join(rows.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        names, shingles = np.unique(np.frombuffer(b"".join(rows.column("shingles").to_pylist()), np.uint64), return_inverse=True)
        first_shingle, component = np.cumsum(size) - size, component.copy()
        a, b = [], []
        for i in range(len(node) - 1):
            later = slice(i + 1, None)
            fits = np.minimum(size[i], size[later]) >= ratio * np.maximum(size[i], size[later])
            at = np.flatnonzero(fits & (component[later] != component[i]) & ((own[later] != own[i]) == across)) + i + 1
            if not len(at):
                continue
            equal = codes[at] == codes[i]
            first = equal[:, : BANDS * BAND].reshape(-1, BANDS, BAND).all(axis=2).argmax(axis=1)
            at = at[(first == band) & _may_reach(equal.mean(axis=1), float(size[i]), size[at].astype(float), percent)]
            if not len(at):
                continue
            held = np.zeros(len(names), dtype=np.int64)
            held[shingles[first_shingle[i] : first_shingle[i] + size[i]]] = 1
            both = np.add.reduceat(held[shingles], first_shingle)[at]
            near = at[100 * both >= percent * (size[i] + size[at] - both)]
            # One link to each other component joins it.
            joined, which = np.unique(component[near], return_index=True)
            a += [node[i]] * len(joined)
            b += node[near[which]].tolist()
            component[np.isin(component, joined)] = component[i]
        return a, b

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in words.runs(batches, "group"):
            a, b = compare(rows)
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return dealt.mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more on word shingles.

    One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id that links lead to) and ``kept`` (whether that is the
    document itself).  The bands are made for a ``percent`` of 80 or more.
    A text of fewer than ``shingle_words`` words is one
    shingle; a NULL, empty or blank one has none and links with nothing.  A
    row without an id is linked with nothing and kept.
    """
    docs = text_rows(docs)
    made = stored(_sketches(docs, shingle_words), "sketches")
    classes = made.where("registers IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    classes = stored(classes, "classes")
    nodes = made.join(classes, (made.doc_id == classes.node) & (made.set_key == classes.set_key), "left_semi")
    nodes = nodes.select(F.col("doc_id").alias("node"), "n_shingles", "registers").dropDuplicates(["node"])

    width = 2 * BAND
    values = [F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(BANDS)]
    bands = nodes.select("node", F.posexplode(F.array(*values)).alias("band", "band_key"))
    pivots = bands.groupBy("band_key").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last")
    bands = stored(bands.join(pivots.drop("last"), "band_key"), "bands")
    near = stored(nodes.join(bands.select("node").distinct(), "node", "left_semi"), "near-nodes")
    wanted = near.select(F.col("node").alias("doc_id")).hint("shuffle_hash")
    sets = stored(_shingle_sets(docs.join(wanted, "doc_id", "left_semi"), shingle_words), "shingle-sets")

    pairs = bands.where("pivot < node").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(_confirmed(_promising(pairs, near, percent), sets, percent), "links")
    named = bands.join(components(links), "node", "left").select("band", "band_key", "node", F.coalesce("component", "node").alias("component"))
    mixed = named.groupBy("band_key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = named.join(mixed.select("band_key"), "band_key", "left_semi").join(near, "node").join(sets, "node")
    more = stored(_across_components(members, percent), "links")
    found = components(links.union(more)) if more.limit(1).count() else components(links)

    grouped = classes.join(found, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    out = made.select("doc_id", "n_shingles", "set_key").join(grouped, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: four-word shingles, similarity 0.8 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, percent=80)
