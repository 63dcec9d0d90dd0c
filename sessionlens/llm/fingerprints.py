"""Fingerprints of texts by weighted minimum hashing.

A text's terms are its pairs of neighbouring words, weighted by how often they
occur.  The occurrences of a term are numbered from 1, and each pair of term
and number is hashed to one of `SAMPLES` slots and a value there; a slot keeps
its smallest value.  A term that occurs often so fills many slots, and every
slot holds a like share of the text's weight.  Two texts then agree in a slot
with a probability equal to their generalised Jaccard similarity: the sum of
the smaller weights over the sum of the larger ones.

All of it is built-in expressions on the text's own row.

A document is also compared with the one after it.  Documents are dealt into
blocks by ranges of their ids; the first one of each block is copied to the end
of the block before it.  So every neighbour lies in the same block, and texts
are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.llm.tables import text_rows
from sessionlens.sources.tables import read_table

SAMPLES = 128

# Blocks of neighbouring documents for each shuffle partition; more of them even out the partitions.
BLOCKS_PER_PARTITION = 8

# While samples are compared by size, a number holds the slot above these bits and the value below them.
VALUE_BITS = 52

# A finished sample is a shorter number: the slot above these bits, a hash of the value below them.
CODE_BITS = 24

_BEFORE_ALL_IDS = -(1 << 63)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def term_counts(text: Column) -> Column:
    """Distinct terms of a text as an array of ``(term, times)``; ``term`` is a hash of two neighbouring words."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    pairs = lambda hashes: F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + 1)))
    terms = F.sort_array(_let(F.transform(words, lambda w: F.xxhash64(w)), pairs))

    def counted(ordered: Column) -> Column:
        last = F.transform(ordered, lambda x, i: F.when(~x.eqNullSafe(F.get(ordered, i + 1)), i + 1))
        runs = lambda ends: F.transform(
            ends, lambda end, i: F.struct(F.get(ordered, end - 1).alias("term"), (end - F.coalesce(F.get(ends, i - 1), F.lit(0))).alias("times"))
        )
        return _let(F.filter(last, lambda end: end.isNotNull()), runs)

    return _let(terms, counted)


def _parts(t: Column) -> Column:
    """Slot and value of each occurrence of a term ``(term, times)``; equal only for equal terms and numbers."""
    return F.transform(F.sequence(F.lit(1), t["times"]), lambda k: F.xxhash64(t["term"], k).bitwiseAND(SAMPLES * (1 << VALUE_BITS) - 1))


def samples(text: Column) -> Column:
    """The smallest sample of each filled slot, in the order of slots."""
    slot = lambda x: F.shiftright(x, VALUE_BITS)
    code = lambda x: F.shiftleft(slot(x), CODE_BITS) + F.xxhash64(x).bitwiseAND((1 << CODE_BITS) - 1)
    smallest = lambda found: F.filter(found, lambda x, i: ~slot(x).eqNullSafe(slot(F.get(found, i - 1))))
    return F.transform(_let(F.sort_array(F.flatten(F.transform(term_counts(text), _parts))), smallest), lambda x: code(x).cast("int"))


def likeness(left: Column, right: Column) -> Column:
    """Equal samples over the slots filled on either side, 0 to 1; texts without terms are equal."""
    filled = F.size(F.array_distinct(F.transform(F.concat(left, right), lambda x: F.shiftright(x, CODE_BITS))))
    return F.when(filled > 0, F.size(F.array_intersect(left, right)) / filled).otherwise(1.0)


def _block(key: Column, starts: Column, n: int) -> Column:
    """Index of the last of ``n`` ascending starts that is not above the key, by halving."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(max(1, n.bit_length())))])
    return F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(F.get(starts, at + step) <= key, step).otherwise(0))


def with_next(docs: DataFrame) -> DataFrame:
    """``block, place, copied, doc_id, text, next_text`` of every row, in blocks of neighbouring ids.

    ``docs`` has ``doc_id`` and ``text``.  The next document has the next id,
    that of the last one is the first; rows that share an id are ordered by a
    hash of their text, and rows without an id come first.  ``copied`` rows are
    the neighbours of a block's last document and belong to the next block.
    """
    spark = docs.sparkSession
    key = F.coalesce("doc_id", F.lit(_BEFORE_ALL_IDS))
    blocks = BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Approximate quantiles are ids that occur, so each block begins with its start.
    quantiles = F.percentile_approx(key, [i / blocks for i in range(blocks)])
    found = docs.agg(F.min(key).alias("first"), quantiles.alias("rest")).first()
    starts = sorted({found["first"], *(found["rest"] or [])} - {None}) or [0]
    bounds = F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>")

    placed = docs.withColumn("key", key).withColumn("own", _block(F.col("key"), bounds, len(starts)))
    own = F.struct(F.col("own").alias("block"), F.lit(False).alias("copied"))
    copy = F.struct(F.pmod(F.col("own") - 1, F.lit(len(starts))).alias("block"), F.lit(True).alias("copied"))
    is_start = F.get(bounds, F.col("own")) == F.col("key")
    dealt = placed.select("doc_id", "text", "key", F.explode(F.when(is_start, F.array(own, copy)).otherwise(F.array(own))).alias("at"))
    dealt = dealt.select("at.*", "key", F.xxhash64("text").alias("tie"), "doc_id", "text")
    order = Window.partitionBy("block").orderBy("copied", "key", "tie")
    return dealt.select(
        "block", F.row_number().over(order).alias("place"), "copied", "doc_id", "text", F.lead("text").over(order).alias("next_text")
    )


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, each also compared with an edited text and with the next document.

    The edited text has its last half (``floor(n_chars / 2)`` code points)
    replaced by as many from the start of the next document, or by all of it.
    One row per row of ``docs``: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint`` and ``edited_fingerprint`` (eight hexadecimal digits
    a sample), ``near_edited`` and ``near_next`` (0 to 1).  A NULL text is empty;
    texts without words have empty fingerprints and are like each other only.
    """
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.left("text", n_chars - half), F.left(F.coalesce("next_text", F.lit("")), half))
    texts = with_next(text_rows(docs)).withColumn("edited", edited)
    told = texts.select(
        "block",
        "place",
        "copied",
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        samples(F.col("text")).alias("own"),
        samples(F.col("edited")).alias("edited"),
    )
    compared = told.withColumn("next", F.lead("own").over(Window.partitionBy("block").orderBy("place"))).where("NOT copied")
    digits = lambda found: F.lower(F.array_join(F.transform(found, lambda x: F.lpad(F.hex(x), 8, "0")), ""))
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        digits(F.col("own")).alias("fingerprint"),
        digits(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of ``documents``."""
    return fingerprints(read_table(spark, data_dir, "documents"))
