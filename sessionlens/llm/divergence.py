"""How the word use of a language's sources differs, with the words' texts joined in only at the end.

Counting words over many sources shuffles each word once for every source and
task.  Here only a 64-bit digest of the word travels:

1. Every task counts its documents' terms by language and source, as digests
   alone, and lists the terms of each language once, with the documents that
   hold them.  Both are stored.
2. The documents are summed by digest, which leaves the digests that enough of
   them hold, and these their counts.  Neither step reads a text.
3. For the digests left, the smallest and the greatest text are found.  Where
   they differ, several terms share a digest: these terms alone are counted
   anew, by text.
4. Sources are compared by digest.  Texts are joined back to the terms that are
   put out.

Frequencies are whole numbers, in parts of 10**9, and smoothed: with ``n``
occurrences of the term, ``total`` of all kept terms and ``terms`` of them, a
term has ``1 + floor(10**9 * (n + 5) / (total + 5 * terms))``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.llm import words
from sessionlens.llm.tables import stored
from sessionlens.sources.tables import read_table

MIN_DOCS = 30
TOP_TERMS = 50

# Terms with texts, and counted digests, that a task holds before it puts them out.
HELD_TERMS = 300_000
HELD_COUNTS = 3_000_000

# Sources and rows that a task compares at once.
BLOCK_SOURCES = 128
BLOCK_ROWS = 20_000

# A-Z become a-z; ASCII characters that aren't letters become spaces.
_LETTERS = bytes(c if c >= 0x80 or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 0x20 for c in range(256))

TERMS_SCHEMA = "lang string, source string, digest long, term string, n long"
PAIRS_SCHEMA = "lang string, source string, item string, apart long, seen long, rest long, terms long"


def _digests(terms: Iterable[bytes], digest_bits: int) -> np.ndarray:
    return (np.fromiter(map(xxhash.xxh3_64_intdigest, terms), dtype=np.uint64) >> np.uint64(64 - digest_bits)).view(np.int64)


def _rows(lang: str, source: str | None, digests: np.ndarray, terms: Iterable[bytes] | None, n: np.ndarray) -> pa.RecordBatch:
    size = len(digests)
    texts = pa.nulls(size, pa.string()) if terms is None else pa.array(terms, pa.binary(), size=size).cast(pa.string())
    columns = [pa.repeat(lang, size), pa.nulls(size, pa.string()) if source is None else pa.repeat(source, size), pa.array(digests), texts, pa.array(n)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "digest", "term", "n"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple[str, str, list[bytes]]]]:
    """Language, source and terms of each text, for a few MB of texts at a time."""
    for batch in batches:
        for part in words.slices(batch, "text"):
            langs, sources, texts = (part.column(x).to_pylist() for x in ("lang", "source", "text"))
            yield ((lang, source, text.translate(_LETTERS).split()) for lang, source, text in zip(langs, sources, texts))


def _count_terms(docs: DataFrame, digest_bits: int) -> DataFrame:
    """Two kinds of rows ``lang, source, digest, term, n``, added up within a task.

    Without a text, ``n`` counts the digest's occurrences in a source; without a
    source, it counts the language's documents that hold the term.
    """

    def added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        digests, row = np.unique(np.concatenate([x for x, _ in parts]), return_inverse=True)
        return digests, np.bincount(row, np.concatenate([n for _, n in parts])).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], list[tuple[np.ndarray, np.ndarray]]] = {}
        in_docs: dict[str, Counter] = {}
        held = 0

        def put_out(texts: bool, numbers: bool) -> Iterator[pa.RecordBatch]:
            for lang, n in in_docs.items() if texts else ():
                yield _rows(lang, None, _digests(n, digest_bits), n, np.fromiter(n.values(), np.int64))
            for (lang, source), parts in counts.items() if numbers else ():
                digests, n = added(parts)
                yield _rows(lang, source, digests, None, n)

        for texts in _texts(batches):
            found: dict[tuple[str, str], Counter] = {}
            for lang, source, terms in texts:
                if terms:
                    found.setdefault((lang, source), Counter()).update(terms)
                    in_docs.setdefault(lang, Counter()).update(set(terms))
            for group, n in found.items():
                counts.setdefault(group, []).append((_digests(n, digest_bits), np.fromiter(n.values(), np.int64)))
                held += len(n)
            if sum(map(len, in_docs.values())) > HELD_TERMS:
                yield from put_out(True, False)
                in_docs.clear()
            if held > HELD_COUNTS:
                counts = {group: [added(parts)] for group, parts in counts.items()}
                held = sum(len(parts[0][0]) for parts in counts.values())
            if held > HELD_COUNTS // 2 and all(len(parts) == 1 for parts in counts.values()):
                yield from put_out(False, True)
                counts, held = {}, 0
        yield from put_out(True, True)

    return docs.mapInArrow(count, TERMS_SCHEMA)


def _count_texts(docs: DataFrame, digest_bits: int) -> DataFrame:
    """``lang, source, digest, term, n``: occurrences in a source, with texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _texts(batches):
            found: dict[tuple[str, str], Counter] = {}
            for lang, source, terms in texts:
                found.setdefault((lang, source), Counter()).update(terms)
            for (lang, source), n in found.items():
                yield _rows(lang, source, _digests(n, digest_bits), n, np.fromiter(n.values(), np.int64))

    return docs.mapInArrow(count, TERMS_SCHEMA)


def _kept_terms(docs: DataFrame, min_docs: int, digest_bits: int) -> tuple[DataFrame, DataFrame]:
    """Terms in enough documents of their language, as ``lang, key, term``, and their counts as ``lang, source, key, n``.

    ``key`` is the digest and, for terms that share one, the term's rank among them.
    """
    terms = stored(_count_terms(docs, digest_bits), "terms")
    listed = terms.where("source IS NULL").select("lang", "digest", "term", "n")
    enough = listed.groupBy("lang", "digest").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs)
    kept = stored(enough.select("lang", "digest"), "kept-digests")
    known = listed.join(kept.hint("shuffle_hash"), ["lang", "digest"], "left_semi")
    texts = stored(known.groupBy("lang", "digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "kept-terms")

    names = texts.where("term = last").select("lang", F.struct("digest", F.lit(0).alias("twin")).alias("key"), "term")
    single = texts.where("term = last").select("lang", "digest").hint("shuffle_hash")
    # Joining and adding up share one shuffle, by language and digest.
    counts = terms.where("source IS NOT NULL").select("lang", "source", "digest", "n").join(single, ["lang", "digest"], "left_semi")
    counts = counts.groupBy("lang", "source", "digest").agg(F.sum("n").alias("n"))
    counts = stored(counts.select("lang", "source", F.struct("digest", F.lit(0).alias("twin")).alias("key"), "n"), "term-counts")

    shared = texts.where("term < last").select("lang", "digest")
    if not shared.limit(1).count():
        return names, counts
    exact = listed.join(shared, ["lang", "digest"], "left_semi").groupBy("lang", "digest", "term").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang", "digest").orderBy("term")).alias("twin")
    several = exact.where(F.col("n") >= min_docs).select("lang", "term", F.struct("digest", rank).alias("key"))
    several = stored(several.select("lang", "key", "term"), "split-terms")
    anew = _count_texts(docs, digest_bits).join(several, ["lang", "term"]).groupBy("lang", "source", "key").agg(F.sum("n").alias("n"))
    return names.union(several), stored(counts.union(anew), "term-counts")


def _parts(n: F.Column, total: F.Column, terms: F.Column) -> F.Column:
    """Smoothed frequency in parts of 10**9; exact for any count."""
    above = (n + 5).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", above, (total + 5 * terms).cast("decimal(20,0)"))


def _source_pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the summed difference of each two sources of a language.

    ``groups``: ``lang, source, rest`` (the frequency of a term that the source
    lacks), ``terms, blocks`` (of digests) and ``source_blocks``.  Two blocks of
    sources meet in a task for every block of digests, so no task holds all
    terms or all sources, and only sums leave it.
    """
    own = F.pmod(F.xxhash64("source"), F.col("source_blocks")).cast("int")
    # Each source is in every block of digests, also where it has no term.
    no_key = F.lit(None).cast(counts.schema["key"].dataType).alias("key")
    marks = groups.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), no_key, F.lit(None).cast("long").alias("p"))
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int").alias("block")
    found = counts.select("lang", "source", "rest", "terms", "source_blocks", block, "key", "p")
    rows = found.union(marks.select(found.columns)).withColumn("own", own)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
    rows = rows.withColumn("cell", F.xxhash64("lang", "block", F.least("own", "other"), F.greatest("own", "other")))
    rows = rows.select("cell", "lang", "source", "own", "other", "rest", "terms", "key", "p")

    def compare(rows: pa.Table) -> pa.RecordBatch:
        sources, row = np.unique(rows.column("source").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        one = {name: np.zeros(len(sources), dtype=np.int64) for name in ("own", "rest", "terms")}
        for name, values in one.items():
            values[row] = rows.column(name).to_numpy()
        counted = rows.column("key").is_valid().to_numpy(zero_copy_only=False)
        keys = rows.column("key").combine_chunks().filter(pa.array(counted))
        pairs = np.stack([np.asarray(keys.field(x), dtype=np.int64) for x in ("digest", "twin")], axis=1)
        _, column = np.unique(pairs, axis=0, return_inverse=True)
        width = int(column.max()) + 1 if len(column) else 0
        p = np.repeat(one["rest"][:, None], width, axis=1)
        p[row[counted], column.ravel()] = rows.column("p").filter(pa.array(counted)).to_numpy()
        across = (rows.column("own").to_numpy() != rows.column("other").to_numpy()).any()
        left, right, apart = [], [], []
        for i in range(len(sources)):
            meets = np.flatnonzero((one["own"] != one["own"][i]) == across)
            meets = meets[meets != i]
            left.append(np.full(len(meets), i))
            right.append(meets)
            apart.append(np.abs(p[meets] - p[i]).sum(axis=1))
        left, right, apart = (np.concatenate(x).astype(np.int64) for x in (left, right, apart))
        lang = pa.repeat(rows.column("lang")[0], len(left))
        columns = [lang, pa.array(sources[left].tolist(), pa.string()), pa.array(sources[right].tolist(), pa.string()), pa.array(apart), pa.array(np.full(len(left), width))]
        columns += [pa.array(np.abs(one["rest"][left] - one["rest"][right])), pa.array(one["terms"][left])]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "apart", "seen", "rest", "terms"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in words.runs(batches, "cell"):
            yield compare(cell)

    sums = rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(pairs, PAIRS_SCHEMA)
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("apart").alias("apart"), F.sum("seen").alias("seen"), F.max("rest").alias("rest"), F.max("terms").alias("terms"))
    # Terms that neither source's blocks hold differ by the sources' sizes alone.
    return sums.select("lang", "source", "item", (F.col("apart") + (F.col("terms") - F.col("seen")) * F.col("rest")).alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS, digest_bits: int = 64) -> DataFrame:
    """For every source of a language, the other sources by distance and the terms that it uses more than the language does.

    ``docs`` has ``text``, ``lang`` and ``source``, where NULL counts as ''.
    Terms are runs of ASCII letters and characters beyond ASCII, with only A-Z
    lower-cased; those in at least ``min_docs`` of the language's documents
    count.  Result: ``lang, source, part, item, value, rank``.

    * part ``pair``: ``item`` is another source, ``value`` the difference of all
      frequencies, summed; the farthest first.
    * part ``term``: ``item`` is a term that the source holds, ``value`` by how
      much it is more frequent than in the language; the first ``top_terms``.

    Ties are ordered by ``item``.  Sources without any term take part in pairs;
    a source alone in its language has none.  An empty table gives no row.
    """
    lang, source, text = (F.coalesce(F.col(x), F.lit("")) for x in ("lang", "source", "text"))
    docs = docs.select(lang.alias("lang"), source.alias("source"), text.cast("binary").alias("text"))
    texts, counts = _kept_terms(docs, min_docs, digest_bits)

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("held"))
    of_lang = texts.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(of_lang, "lang", "left")
    groups = groups.fillna(0, ["total", "held", "terms"])
    sizes = groups.groupBy("lang").agg(
        F.sum("total").alias("lang_total"),
        F.greatest(F.lit(1), F.ceil(F.sum("held") / BLOCK_ROWS)).cast("int").alias("blocks"),
        F.ceil(F.count("*") / BLOCK_SOURCES).cast("int").alias("source_blocks"),
    )
    rest = F.when(F.col("terms") > 0, _parts(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    groups = stored(groups.join(sizes, "lang").withColumn("rest", rest), "term-groups")

    p = _parts(F.col("n"), F.col("total"), F.col("terms")).alias("p")
    by_source = counts.join(groups, ["lang", "source"]).select("lang", "source", "key", "n", p, "rest", "terms", "lang_total", "blocks", "source_blocks")
    pairs = _source_pairs(by_source, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    in_lang = counts.groupBy("lang", "key").agg(F.sum("n").alias("lang_n"))
    above = (F.col("p") - _parts(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).alias("value")
    ahead = by_source.join(in_lang, ["lang", "key"]).select("lang", "source", "key", above).where("value > 0")
    of_source = Window.partitionBy("lang", "source")
    # Terms with equal values stay together until their texts can order them.
    ahead = ahead.withColumn("place", F.rank().over(of_source.orderBy(F.desc("value")))).where(F.col("place") <= top_terms)
    ahead = ahead.join(texts, ["lang", "key"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    ranked = pairs.union(ahead).withColumn("rank", rank)
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of ``documents`` within each language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
