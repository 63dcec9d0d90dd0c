"""From raw documents to training tokens: five stages, each written as Parquet and read by the next.

1. Documents of low quality go.
2. Lines that ten or more of the remaining documents share go.
3. Of each group of near-duplicates, the document with the smallest id stays.
4. Documents that hold benchmark items go.
5. What is left is encoded as SentencePiece ids.

A stage takes the session, the documents that the stage before kept and the
folder of the other tables.  All but the last return the columns that they got.
Rows without an id, with a NULL text or under a repeated id pass like others;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import decontaminate, line_dedup, near_dedup, pieces, quality
from sessionlens.llm.tables import stored
from sessionlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labelled ones, doesn't reject."""
    labels = quality.training_labels(read_table(spark, sf_dir, "labels"))
    labelled = docs.join(labels.select("doc_id"), "doc_id", "left_semi")
    return quality.good_documents(docs, quality.learn(quality.document_features(labelled), labels))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; ``n_chars`` counts what stays."""
    cleaned = line_dedup.LineIndex.build(docs, min_docs=10, min_chars=1).clean(docs)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cleaned.select(*[changed.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles have a similarity of 0.8 or more."""
    found = near_dedup.near_duplicates(docs, shingle_words=5, percent=80)
    return docs.join(found.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    return decontaminate.clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``pieces``, their number, and the digest of the text decoded from them."""
    return pieces.round_trip(docs, pieces.read_model())


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_shared_lines),
    ("near dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
