"""Continue IP sessions across runs.

A run that sessionizes one batch of logs leaves each IP's last session open:
the next batch may continue it.  The previous run saves that session as open
state (ip, session_id, start_time, last_time and its running totals); this
run sessionizes only its new hits and then settles each IP against its
carried session:

* new sessions that start before the carried ``last_time``, however long
  before, or at most the threshold after it (in whole seconds) are part of the
  carried session: it keeps its number, takes the earlier start and the later
  end, and adds up the totals;
* the other new sessions are numbered on after the carried number.

The work is one sessionizing pass over the new hits plus a join with the
open state on ``ip``; old hits are never read again.  Results are upserted
into a session table by ``(ip, session_id)`` and the next open state is
written beside it.  Tables are written as numbered versions, so a rerun on
the same inputs writes a new version with the same rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.operators import summarize
from sessionlens.schema import DEFAULT_GAP_SECONDS, OPEN_SESSION_SCHEMA, SESSION_MEASURES

SESSION_KEY = ["ip", "session_id"]


def _timed(hits: DataFrame) -> DataFrame:
    return hits.where(F.col("request_timestamp").isNotNull())


def continuation(open_sessions: DataFrame, hits: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """For each carried session: the IP's first new hit and whether it continues the session."""
    firsts = _timed(hits).groupBy("ip").agg(F.min("request_timestamp").alias("first_hit"))
    joined = open_sessions.select("ip", "session_id", "last_time").join(firsts, "ip", "left")
    gap = F.unix_seconds(F.col("first_hit")) - F.unix_seconds(F.col("last_time"))
    continued = F.coalesce(F.col("first_hit").isNotNull() & (gap <= F.lit(gap_seconds)), F.lit(False))
    return joined.select("ip", "session_id", "first_hit", continued.alias("continued"))


def _add_nullable(a: str, b: str) -> F.Column:
    both_null = F.col(a).isNull() & F.col(b).isNull()
    total = F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))
    return F.when(both_null, F.lit(None)).otherwise(total)


def continue_sessions(
    open_sessions: DataFrame, hits: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Summaries of every IP session touched by the new hits, carried sessions settled.

    Columns are those of the session summaries.  Carried sessions without
    new hits are not returned.
    """
    new = summarize.session_summaries(_timed(hits), "ip", gap_seconds)
    carried = open_sessions.select(
        "ip",
        F.col("session_id").alias("c_id"),
        F.col("start_time").alias("c_start"),
        F.col("last_time").alias("c_last"),
        F.col("total_requests").alias("c_requests"),
        F.col("processing_time").alias("c_processing"),
        F.col("bytes_exchanged").alias("c_bytes"),
    )
    gap = F.unix_seconds("start_time") - F.unix_seconds("c_last")
    s = new.join(carried, "ip", "left").withColumn("joins", F.coalesce(gap <= gap_seconds, F.lit(False)))
    # Sessions that join the carried one are the first of their IP.
    joining = F.count_if("joins").over(Window.partitionBy("ip"))
    later = F.coalesce("c_id", F.lit(0)) + F.col("session_id") - joining
    s = s.withColumn("session_id", F.when(F.col("joins"), F.col("c_id")).otherwise(later).cast("bigint"))
    for name in ("c_start", "c_last", "c_requests", "c_processing", "c_bytes"):
        s = s.withColumn(name, F.when(F.col("joins"), F.col(name)))
    s = s.groupBy("ip", "session_id").agg(
        (F.sum("total_requests") + F.coalesce(F.max("c_requests"), F.lit(0))).alias("total_requests"),
        F.least(F.min("start_time"), F.min("c_start")).alias("start_time"),
        F.greatest(F.max("end_time"), F.max("c_last")).alias("end_time"),
        F.sum("processing_time").alias("processing_time"),
        F.max("c_processing").alias("c_processing"),
        F.sum("bytes_exchanged").alias("bytes_exchanged"),
        F.max("c_bytes").alias("c_bytes"),
    )
    return s.select(
        "ip",
        "session_id",
        F.col("total_requests").cast("bigint"),
        "start_time",
        "end_time",
        (F.unix_seconds("end_time") - F.unix_seconds("start_time")).cast("bigint").alias("duration"),
        _add_nullable("processing_time", "c_processing").cast("double").alias("processing_time"),
        _add_nullable("bytes_exchanged", "c_bytes").cast("bigint").alias("bytes_exchanged"),
    )


def next_open_sessions(open_sessions: DataFrame, updates: DataFrame) -> DataFrame:
    """Open state for the next run: each IP's last session, new or carried."""
    last = updates.groupBy("ip").agg(F.max_by(F.struct(*updates.columns), F.col("session_id")).alias("s"))
    fresh = last.select(
        "ip",
        F.col("s.session_id").alias("session_id"),
        F.col("s.start_time").alias("start_time"),
        F.col("s.end_time").alias("last_time"),
        F.col("s.total_requests").alias("total_requests"),
        F.col("s.processing_time").alias("processing_time"),
        F.col("s.bytes_exchanged").alias("bytes_exchanged"),
    )
    untouched = open_sessions.join(updates.select("ip").distinct(), "ip", "left_anti")
    return fresh.unionByName(untouched.select(*OPEN_SESSION_SCHEMA.fieldNames()))


# --- versioned tables ---------------------------------------------------------


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _version_number(name: str) -> int | None:
    """``n`` of a version folder named ``v=<n>`` or ``v=<n>-<attempt>``."""
    if not name.startswith("v="):
        return None
    head = name[2:].split("-", 1)[0]
    return int(head) if head.isdigit() else None


def _versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Version folders under ``root``, committed or not: number and folder path."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        n = _version_number(status.getPath().getName())
        if status.isDirectory() and n is not None:
            found.append((n, f"{root}/{status.getPath().getName()}"))
    return found


def latest_committed(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str] | None:
    """Number and folder of the highest committed version under ``root`` (below ``before`` if given)."""
    for n, path in sorted(_versions(spark, root), reverse=True):
        if before is None or n < before:
            fs, marker = _fs(spark, f"{path}/_SUCCESS")
            if fs.exists(marker):
                return n, path
    return None


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version number under ``root`` (a version folder with a success marker)."""
    found = latest_committed(spark, root)
    return None if found is None else found[0]


def read_latest(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame | None:
    """The latest committed version of a versioned table, or None if there is none."""
    found = latest_committed(spark, root, before)
    if found is None:
        return None
    return spark.read.schema(schema).parquet(found[1])


def write_version(
    spark: SparkSession, df: DataFrame, root: str, number: int | None = None, partition_by: str | None = None
) -> str:
    """Write ``df`` as a new version under ``root`` and return its folder.

    Without ``number`` it takes the next free number.  A given number that
    already has a folder (an attempt that did not finish) gets a fresh
    attempt folder beside it; nothing is deleted.  ``partition_by`` names a
    column to lay the version out by, one folder per value.
    """
    versions = _versions(spark, root)
    if number is None:
        number = max((n for n, _ in versions), default=-1) + 1
    path = f"{root}/v={number}"
    if any(n == number for n, _ in versions):
        path = f"{path}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def partition_folders(spark: SparkSession, folder: str, column: str) -> list[tuple[int, str]]:
    """The ``column=<n>`` folders of a written table: integer value and path."""
    fs, hfolder = _fs(spark, folder)
    if not fs.exists(hfolder):
        return []
    prefix = f"{column}="
    found = []
    for status in fs.listStatus(hfolder):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            found.append((int(name[len(prefix):]), f"{folder}/{name}"))
    return sorted(found)


def upsert_sessions(spark: SparkSession, updates: DataFrame, table_root: str) -> str:
    """Replace or add the ``(ip, session_id)`` rows of ``updates`` in the session table."""
    existing = read_latest(spark, table_root, updates.schema)
    merged = updates
    if existing is not None:
        merged = existing.join(updates.select(*SESSION_KEY), SESSION_KEY, "left_anti").unionByName(updates)
    return write_version(spark, merged, table_root)


@dataclass(frozen=True)
class IncrementResult:
    """Folders one incremental run wrote."""

    changes_path: str
    table_path: str
    state_path: str


def run_increment(
    spark: SparkSession,
    open_sessions: DataFrame,
    hits: DataFrame,
    root: str,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
) -> IncrementResult:
    """One incremental run under ``root``: the changed sessions, the upserted table and the next state.

    The changed rows are written first and the other two tables are built from
    that written copy, so the new hits are sessionized once.
    """
    changes_path = write_version(spark, continue_sessions(open_sessions, hits, gap_seconds), f"{root}/changes")
    changes = spark.read.parquet(changes_path).select("ip", "session_id", *SESSION_MEASURES)
    table_path = upsert_sessions(spark, changes, f"{root}/sessions")
    state_path = write_version(spark, next_open_sessions(open_sessions, changes), f"{root}/open_sessions")
    return IncrementResult(changes_path, table_path, state_path)
