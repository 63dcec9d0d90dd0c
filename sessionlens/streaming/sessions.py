"""Sessions kept current over an access log read as a stream.

Rows arrive out of order, hours late and repeated, and no lateness cut-off
may drop any of them: a late hit must join, extend or merge sessions exactly
as batch sessionizing would.  That rules out a watermark-bounded session
window, and the state it needs (every session of every visitor) is kept as a
table rather than in the stream's state store.

State.  Sessions of a key are intervals of whole seconds.  Because a session
boundary depends only on the gap between neighbouring seconds, the sessions
of old hits plus new hits are exactly the sessions formed from the old
session intervals and the new hit seconds: intervals closer than the
threshold chain together.  So the state is the session table itself, one row
per session with its interval and running totals, plus, for URL lists, one
row per distinct (session, URL).  Both are laid out by the hour in which the
session ends.

Only changed hours are rewritten.  Stored sessions are already separated by
more than the threshold, so a batch can only change sessions that lie within
the threshold of one of its hits.  Each micro-batch (``foreachBatch``):

1. cuts its hits into session fragments by key and hour, so a hot key adds a
   few rows per hour however many hits it has, and keeps only those (and the
   hits for URL lists);
2. reads the stored sessions of the hours that a new hit can touch: the
   manifest knows from when to when an hour's sessions reach;
3. merges stored sessions and fragments per key with a running maximum over a
   window ordered by start (gaps and islands);
4. finds the hours it changes: those in which a stored part of a session
   holding new hits ended, and the one in which that session now ends.  A
   few very late rows thus read and rewrite a few old hours, not every later one;
5. writes the sessions of those hours as version ``v=<batch id>``, one
   folder per end hour, with their URL rows placed by joining on (key,
   hour), never by a window, and filed in the shuffle that drops repeats, and
   then a manifest naming, for every hour, the folder that holds it: other
   hours keep the folders of earlier versions.

The manifest is the commit point.  A replayed batch finds its manifest and
does nothing, and each version is built only from the last committed
manifest, so a stop or a lost executor never loses or double counts rows.
The cost of a batch is its own rows, a read of the hours near them, and a
rewrite of the hours it changes, not the whole state.

Batches are numbered by the stream's checkpoint.  The state remembers the
stream that made it and refuses any other: a stream with a new checkpoint
starts again at batch 0, and its rows would pass for batches already applied.

Session numbers are not stored: a late session renumbers every later session
of its key, so numbers are given when the table is read, by a window over a
key's sessions (at most one per threshold of time the log spans).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sessionlens.operators import prepare, summarize
from sessionlens.plans.incremental import latest_committed, partition_folders, read_latest, write_version
from sessionlens.sources.logtext import parse_log_lines
from sessionlens.schema import ACCESS_LOG_SCHEMA, DEFAULT_GAP_SECONDS, SESSION_MEASURES

# Width of the stored partitions: sessions are filed by the hour they end in.
HOUR_SECONDS = 3600
PARTITION_COLUMN = "end_hour"

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("end_hour", T.LongType()),
        T.StructField("table", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("first_s", T.LongType()),
    ]
)

STREAM_SCHEMA = "stream string"

# Spark skips files written over a week before the newest one unless told otherwise; late files count here.
MAX_FILE_AGE = "36500d"


class StoredHour(NamedTuple):
    """Where a table keeps the sessions that end in an hour, and the second at which the earliest of them starts."""

    end_hour: int
    table: str
    path: str
    first_s: int


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The access-log files arriving in ``path`` (a folder or a glob) as a stream of typed rows."""
    reader = spark.readStream.schema(ACCESS_LOG_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_log_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw log text files arriving in ``path`` as a stream of typed rows (blank lines skipped)."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return parse_log_lines(reader.text(path).withColumnRenamed("value", "line"))


def session_schema(key: str) -> T.StructType:
    """Columns of the stored session table (numbers are given on reading)."""
    return T.StructType(
        [
            T.StructField(key, T.StringType()),
            T.StructField("start_time", T.TimestampType()),
            T.StructField("end_time", T.TimestampType()),
            T.StructField("total_requests", T.LongType()),
            T.StructField("processing_time", T.DoubleType()),
            T.StructField("bytes_exchanged", T.LongType()),
        ]
    )


def url_schema(key: str) -> T.StructType:
    """Columns of the stored URL table: the start second of the session, and one URL."""
    return T.StructType(
        [
            T.StructField(key, T.StringType()),
            T.StructField("start_s", T.LongType()),
            T.StructField("url", T.StringType()),
        ]
    )


def near_hits(
    stored: Iterable[StoredHour], hit_hours: Iterable[int], gap_seconds: int = DEFAULT_GAP_SECONDS
) -> list[StoredHour]:
    """The stored hours whose sessions lie within the threshold of an hour that has new hits."""
    hours = sorted(hit_hours)
    near = []
    for entry in stored:
        at = bisect_left(hours, (entry.first_s - gap_seconds) // HOUR_SECONDS)
        if at < len(hours) and hours[at] * HOUR_SECONDS < (entry.end_hour + 1) * HOUR_SECONDS + gap_seconds:
            near.append(entry)
    return near


def _end_hour(end_s: F.Column) -> F.Column:
    return F.floor(end_s / F.lit(HOUR_SECONDS)).cast("bigint")


def merge_hits(
    hits: DataFrame,
    sessions: DataFrame,
    key: str,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    fragments: DataFrame | None = None,
) -> DataFrame:
    """Merged sessions after adding ``hits`` to stored ``sessions``.

    ``hits`` are prepared hits with a time.  One row per merged session with
    the stored columns, ``start_s``/``end_s``, its ``end_hour``, ``_changed``
    (1 when a new hit lies in it) and ``_stored_hours``, the hours in which its
    stored parts ended.  Sessions that the batch does not touch come out
    unchanged: their intervals are already apart.  ``fragments`` may pass the
    hits' measured fragments if they are already there.
    """
    if fragments is None:
        fragments = summarize.measured_fragments(hits, key, gap_seconds)
    intervals = sessions.select(
        key,
        F.unix_seconds("start_time").alias("start_s"),
        F.unix_seconds("end_time").alias("end_s"),
        F.col("total_requests").alias("n_urls"),
        F.col("start_time").alias("first_ts"),
        F.col("end_time").alias("last_ts"),
        F.col("processing_time").alias("proc"),
        F.col("bytes_exchanged").alias("bytes"),
        F.lit(0).alias("_new"),
    ).unionByName(
        fragments.select(
            key,
            F.col("_lo").alias("start_s"),
            F.col("_hi").alias("end_s"),
            "n_urls",
            "first_ts",
            "last_ts",
            F.col("proc_sum").alias("proc"),
            F.col("bytes_sum").alias("bytes"),
            F.lit(1).alias("_new"),
        )
    )

    by_start = Window.partitionBy(key).orderBy("start_s", "end_s")
    reach = F.max("end_s").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | ((F.col("start_s") - reach) > F.lit(gap_seconds)), 1).otherwise(0)
    grouped = intervals.withColumn("_open", opens).withColumn(
        "_group", F.sum("_open").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    merged = grouped.groupBy(key, "_group").agg(
        F.min("start_s").alias("start_s"),
        F.max("end_s").alias("end_s"),
        F.sum("n_urls").cast("bigint").alias("total_requests"),
        F.min("first_ts").alias("start_time"),
        F.max("last_ts").alias("end_time"),
        F.sum("proc").cast("double").alias("processing_time"),
        F.sum("bytes").cast("bigint").alias("bytes_exchanged"),
        F.max("_new").alias("_changed"),
        F.collect_set(F.when(F.col("_new") == 0, _end_hour(F.col("end_s")))).alias("_stored_hours"),
    )
    return merged.withColumn(PARTITION_COLUMN, _end_hour(F.col("end_s"))).drop("_group")


def touched_hours(merged: DataFrame) -> list[int]:
    """Stored hours whose sessions a batch changes, from :func:`merge_hits`'s rows.

    A changed session is rewritten in the hour it now ends, and every hour in
    which one of the stored sessions it absorbed ended loses that session.
    Every other hour keeps its folder.  The list is at most one entry per
    hour, like the manifest.
    """
    changed = merged.where(F.col("_changed") == 1)
    hours = changed.select(F.explode(F.array_union("_stored_hours", F.array(PARTITION_COLUMN))).alias("hour"))
    return sorted(r["hour"] for r in hours.distinct().collect())


def place_urls(hits: DataFrame, urls: DataFrame, merged: DataFrame, key: str, parts: int = 1) -> DataFrame:
    """Stored URL rows of ``merged`` sessions from the stored ``urls`` and the new ``hits``.

    Every URL row moves to the merged session that covers its second.  The join
    is by key and hour, in which a key has only a few sessions, so URL rows are
    shuffled once to be placed and once to drop repeats.  The second shuffle
    also brings each end hour's rows together, in ``parts`` parts, so that they
    can be written by hour as they are.
    """
    points = urls.select(key, F.col("start_s").alias("s"), "url").unionByName(
        hits.select(key, F.col("epoch_s").alias("s"), "url")
    )
    covered = F.sequence(_end_hour(F.col("start_s")), _end_hour(F.col("end_s")))
    session_hours = merged.select(key, F.explode(covered).alias("_hour"), "start_s", "end_s", PARTITION_COLUMN)
    placed = points.withColumn("_hour", _end_hour(F.col("s"))).join(session_hours, [key, "_hour"])
    placed = placed.where(F.col("s").between(F.col("start_s"), F.col("end_s")))
    part = F.pmod(F.hash(key, "start_s", "url"), F.lit(parts)).alias("_part")
    filed = placed.select(key, "start_s", "url", PARTITION_COLUMN, part).repartition(PARTITION_COLUMN, "_part")
    return filed.distinct().drop("_part")


def number_sessions(stored: DataFrame, key: str) -> DataFrame:
    """Session rows with their numbers: ``(key, session_id, measures...)`` in start order per key."""
    number = F.row_number().over(Window.partitionBy(key).orderBy("start_time"))
    return stored.select(
        key,
        number.cast("bigint").alias("session_id"),
        "total_requests",
        "start_time",
        "end_time",
        (F.unix_seconds("end_time") - F.unix_seconds("start_time")).cast("bigint").alias("duration"),
        "processing_time",
        "bytes_exchanged",
    ).select(key, "session_id", *SESSION_MEASURES)


def session_urls(sessions: DataFrame, urls: DataFrame, key: str) -> DataFrame:
    """Distinct ``(key, session_id, url)`` rows from numbered sessions and stored URL rows."""
    starts = sessions.select(key, "session_id", F.unix_seconds("start_time").alias("start_s"))
    return urls.join(starts, [key, "start_s"]).select(key, "session_id", "url")


def url_counts(sessions: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """``(key, session_id, unique_urls)`` rows from numbered sessions and their stored URL counts."""
    starts = sessions.select(key, "session_id", F.unix_seconds("start_time").alias("start_s"))
    return counts.join(starts, [key, "start_s"]).select(key, "session_id", "unique_urls")


def check_stream(spark: SparkSession, root: str) -> None:
    """Tie the state under ``root`` to the running stream; fail if it was made by a stream with another checkpoint.

    Batches that no stream numbers (``process`` called directly) are not checked.
    """
    running = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if running is None:
        return
    known = read_latest(spark, f"{root}/stream", STREAM_SCHEMA)
    if known is None:
        write_version(spark, spark.createDataFrame([(running,)], STREAM_SCHEMA), f"{root}/stream")
    elif known.first()["stream"] != running:
        raise RuntimeError(
            f"the state in {root} was made by a stream whose checkpoint is gone or different; "
            "restore that checkpoint, or start with a new state folder and read all input again"
        )


def _committed(spark: SparkSession, root: str, version: int) -> bool:
    found = latest_committed(spark, root)
    return found is not None and found[0] >= version


def _read_folders(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


class SessionStream:
    """Keeps the session table of ``key`` (and optionally its URL lists) under ``root``.

    ``root/sessions``, ``root/urls`` and ``root/url_counts`` hold one version per
    micro-batch, each holding only the hours that batch rewrote;
    ``root/manifest`` holds, per batch, the folder of every hour;
    ``root/checkpoint`` is the stream's own progress and ``root/stream`` its identity.
    """

    def __init__(self, root: str, key: str = "ip", gap_seconds: int = DEFAULT_GAP_SECONDS, keep_urls: bool = False):
        self.root = root.rstrip("/")
        self.key = key
        self.gap_seconds = gap_seconds
        self.keep_urls = keep_urls

    @property
    def sessions_root(self) -> str:
        return f"{self.root}/sessions"

    @property
    def urls_root(self) -> str:
        return f"{self.root}/urls"

    @property
    def url_counts_root(self) -> str:
        return f"{self.root}/url_counts"

    @property
    def manifest_root(self) -> str:
        return f"{self.root}/manifest"

    def manifest(self, spark: SparkSession, before: int | None = None) -> list[StoredHour]:
        """The stored hours as of the last committed batch (below ``before`` if given).

        One row per stored hour and table: metadata that grows with the hours
        the log spans, not with its rows.
        """
        found = read_latest(spark, self.manifest_root, MANIFEST_SCHEMA, before)
        if found is None:
            return []
        return [StoredHour(*r) for r in found.collect()]

    def _commit(self, spark: SparkSession, entries: list[StoredHour], batch_id: int) -> None:
        table = spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1)
        write_version(spark, table, self.manifest_root, batch_id)

    def timed_hits(self, log: DataFrame) -> DataFrame:
        """The hits of ``log`` that have a time, with the columns that sessions need."""
        hits = prepare.prepare_hits(log).where(F.col("epoch_s").isNotNull())
        return hits.select(self.key, "epoch_s", "request_timestamp", "url", "processing_time", "bytes_exchanged")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of log rows; a batch already applied is skipped."""
        self.process_hits(self.timed_hits(batch), batch_id)

    def process_hits(self, hits: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of :meth:`timed_hits`; a batch already applied is skipped."""
        spark = hits.sparkSession
        check_stream(spark, self.root)
        if _committed(spark, self.manifest_root, batch_id):
            return
        previous = self.manifest(spark, before=batch_id)
        if self.keep_urls:
            hits = hits.persist(StorageLevel.MEMORY_AND_DISK)
        fragments = summarize.measured_fragments(hits, self.key, self.gap_seconds, HOUR_SECONDS)
        fragments = fragments.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            hit_hours = [r["_bucket"] for r in fragments.select("_bucket").distinct().collect()]
            if not hit_hours:
                self._commit(spark, previous, batch_id)
                return
            near = near_hits(previous, hit_hours, self.gap_seconds)
            stored = _read_folders(spark, [e.path for e in near if e.table == "sessions"], session_schema(self.key))
            merged = merge_hits(hits, stored, self.key, self.gap_seconds, fragments)
            merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                touched = touched_hours(merged)
                rewrite = set(touched)
                rewritten = merged.where(F.col(PARTITION_COLUMN).isin(touched))
                entries = [e for e in previous if e.end_hour not in rewrite]
                firsts = dict(rewritten.groupBy(PARTITION_COLUMN).agg(F.min("start_s")).collect())

                def write(table: str, root: str, df: DataFrame) -> str:
                    """Write the rows of the changed hours, split by hour, and enter their folders."""
                    written = write_version(spark, df, root, batch_id, PARTITION_COLUMN)
                    folders = partition_folders(spark, written, PARTITION_COLUMN)
                    entries.extend(StoredHour(h, table, p, firsts[h]) for h, p in folders)
                    return written

                if self.keep_urls:
                    url_folders = [e.path for e in near if e.table == "urls" and e.end_hour in rewrite]
                    urls = _read_folders(spark, url_folders, url_schema(self.key))
                    # A few parts for each task keep the tasks even.
                    parts = -(-4 * int(spark.conf.get("spark.sql.shuffle.partitions")) // len(touched))
                    new_urls = place_urls(hits, urls, rewritten, self.key, parts)
                    written = spark.read.schema(new_urls.schema).parquet(write("urls", self.urls_root, new_urls))
                    counts = written.groupBy(self.key, "start_s", PARTITION_COLUMN).agg(F.count("url").alias("unique_urls"))
                    write("url_counts", self.url_counts_root, counts.hint("rebalance", PARTITION_COLUMN))
                new_sessions = rewritten.select(*session_schema(self.key).fieldNames(), PARTITION_COLUMN)
                write("sessions", self.sessions_root, new_sessions.hint("rebalance", PARTITION_COLUMN))
            finally:
                merged.unpersist()
            self._commit(spark, entries, batch_id)
        finally:
            fragments.unpersist()
            hits.unpersist()

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start the stream with this state; ``available_now`` processes what is there and stops.

        Hits are prepared in the stream itself, so that its files are read for the columns needed only.
        """
        writer = self.timed_hits(stream).writeStream.foreachBatch(self.process_hits)
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def _stored(self, spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
        return _read_folders(spark, [e.path for e in self.manifest(spark) if e.table == table], schema)

    def sessions(self, spark: SparkSession) -> DataFrame:
        """The current session table, numbered."""
        return number_sessions(self._stored(spark, "sessions", session_schema(self.key)), self.key)

    def urls(self, spark: SparkSession) -> DataFrame:
        """The current distinct URLs of each session."""
        urls = self._stored(spark, "urls", url_schema(self.key))
        return session_urls(self.sessions(spark), urls, self.key)


    def unique_url_counts(self, spark: SparkSession) -> DataFrame:
        """The current number of distinct non-NULL URLs of each session."""
        schema = f"{self.key} string, start_s long, unique_urls long"
        return url_counts(self.sessions(spark), self._stored(spark, "url_counts", schema), self.key)


class InvalidCountStream:
    """Running count of invalid records, kept by a streaming aggregation and written per batch."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def counts_root(self) -> str:
        return f"{self.root}/counts"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        check_stream(batch.sparkSession, self.root)
        if _committed(batch.sparkSession, self.counts_root, batch_id):
            return
        write_version(batch.sparkSession, batch, self.counts_root, batch_id)

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        from sessionlens import functions as SF

        counted = stream.agg(F.count_if(SF.invalid_record()).cast("bigint").alias("invalid_count"))
        writer = (
            counted.writeStream.outputMode("complete")
            .foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def count(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([T.StructField("invalid_count", T.LongType())])
        current = read_latest(spark, self.counts_root, schema)
        if current is None:
            current = spark.createDataFrame([], schema)
        return current.agg(F.coalesce(F.max("invalid_count"), F.lit(0)).cast("bigint").alias("invalid_count"))
