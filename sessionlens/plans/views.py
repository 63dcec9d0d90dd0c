"""Publish the log, its hits and its sessions as named SQL tables.

Analysts query the names with ``spark.sql``.  The raw log stays a plain
view over the files; the four derived tables can be cached so repeated ad hoc
queries do not sessionize again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators import prepare, sessionize, summarize

# View names: raw log, IP-sessionized hits, IP sessions, fingerprint-sessionized hits, fingerprint sessions.
VIEW_NAMES = ("rawLogs", "logs", "sessonizedLogs", "logsById", "sessonizedLogsById")


def session_tables(raw: DataFrame) -> dict[str, DataFrame]:
    """The five tables, by view name."""
    hits = prepare.prepare_hits(raw)
    return {
        "rawLogs": raw,
        "logs": sessionize.sessionize(hits, "ip"),
        "sessonizedLogs": summarize.session_summaries(hits, "ip"),
        "logsById": sessionize.sessionize(hits, "id"),
        "sessonizedLogsById": summarize.session_summaries(hits, "id"),
    }


def publish(raw: DataFrame, cache: bool = False) -> dict[str, DataFrame]:
    """Register the five tables as temporary views; optionally cache the derived four."""
    tables = session_tables(raw)
    for name, df in tables.items():
        if cache and name != "rawLogs":
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            tables[name] = df
        df.createOrReplaceTempView(name)
    return tables


def view_row_counts(spark: SparkSession, names: tuple[str, ...] = VIEW_NAMES) -> DataFrame:
    """One row per view: its name and what ``SELECT count(*)`` over it returns."""
    counts = [
        spark.sql(f"SELECT count(*) AS row_count FROM {name}").select(
            F.lit(name).alias("view"), F.col("row_count").cast("bigint")
        )
        for name in names
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
