"""Per-session summaries and URL lists.

Summaries are computed in two steps: hits are shuffled once, by key and hour,
and summed up to session fragments, and only those are brought together by key.
Every measure (counts, minima, maxima, sums) composes exactly across the two steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.sessionize import (
    DEFAULT_BUCKET_SECONDS,
    _keys,
    fragments,
    hit_fragments,
    number_fragments,
    place_in_sessions,
)
from sessionlens.schema import DEFAULT_GAP_SECONDS, SESSION_MEASURES


def session_fragments(
    hits: DataFrame,
    key: str | Sequence[str] = "ip",
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Numbered session fragments with their measures: the shared middle of every session report.

    One row per key, hour bucket and fragment: ``_lo``/``_hi`` (first and last
    second), ``session_id`` and the partial measures.  It is far smaller than
    the hits, so a run that needs both summaries and URL lists can keep it.
    """
    keys = _keys(key)
    return number_fragments(measured_fragments(hits, keys, gap_seconds, bucket_seconds), keys, gap_seconds)


def measured_fragments(
    hits: DataFrame,
    key: str | Sequence[str] = "ip",
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """The fragments of :func:`session_fragments` before they are numbered."""
    keys = _keys(key)
    measured = hits.select(
        *keys,
        "epoch_s",
        "request_timestamp",
        F.col("url").isNotNull().alias("_has_url"),
        "processing_time",
        "bytes_exchanged",
    )
    s = fragments(measured, keys, gap_seconds, bucket_seconds)
    return s.groupBy(*keys, "_bucket", "_frag").agg(
        F.min("epoch_s").alias("_lo"),
        F.max("epoch_s").alias("_hi"),
        F.count(F.lit(1)).alias("_n_hits"),
        F.count_if("_has_url").alias("n_urls"),
        F.min("request_timestamp").alias("first_ts"),
        F.max("request_timestamp").alias("last_ts"),
        F.sum("processing_time").alias("proc_sum"),
        F.sum("bytes_exchanged").alias("bytes_sum"),
    )


def summaries_from_fragments(numbered: DataFrame, key: str | Sequence[str] = "ip") -> DataFrame:
    """Session summaries from :func:`session_fragments`."""
    keys = _keys(key)
    sessions = numbered.groupBy(*keys, "session_id").agg(
        F.sum("n_urls").cast("bigint").alias("total_requests"),
        F.min("first_ts").alias("start_time"),
        F.max("last_ts").alias("end_time"),
        (F.max("_hi") - F.min("_lo")).cast("bigint").alias("duration"),
        F.sum("proc_sum").cast("double").alias("processing_time"),
        F.sum("bytes_sum").cast("bigint").alias("bytes_exchanged"),
    )
    return sessions.select(*keys, "session_id", *SESSION_MEASURES)


def session_summaries(
    hits: DataFrame,
    key: str | Sequence[str] = "ip",
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Summarize each session of ``key`` over prepared hits.

    One row per key and ``session_id``: ``total_requests`` (non-NULL URLs,
    repeats included), ``start_time`` and ``end_time``, ``duration`` (last
    minus first whole second), and the summed ``processing_time`` and
    ``bytes_exchanged`` (NULLs skipped, NULL when all are NULL).  A one-hit
    session lasts 0; the NULL-time session has NULL times and duration.

    The plan is a straight chain with no join: session fragments per hour
    bucket, fragment numbering per key, then one aggregation per session;
    every measure composes exactly along it.
    """
    keys = _keys(key)
    return summaries_from_fragments(session_fragments(hits, keys, gap_seconds, bucket_seconds), keys)


def session_urls(
    hits: DataFrame,
    key: str | Sequence[str] = "ip",
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    numbered: DataFrame | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Distinct ``(key, session_id, url)`` rows; a NULL URL is one value.

    ``numbered`` may pass fragments already built by :func:`session_fragments`
    with the same threshold and bucket width.  With ``in_order`` the rows are
    sorted by all their columns; the shuffle that orders them also brings equal
    rows together, and a session with very many URLs still spreads over tasks.
    """
    keys = _keys(key)
    if numbered is None:
        numbered = hit_fragments(hits, keys, gap_seconds, bucket_seconds)
    placed = place_in_sessions(hits.select(*keys, "epoch_s", "url"), numbered, keys, bucket_seconds)
    columns = [*keys, "session_id", "url"]
    urls = placed.select(*columns)
    if in_order:
        return urls.repartitionByRange(*columns).distinct().sortWithinPartitions(*columns)
    return urls.distinct()


def unique_url_counts(session_url_rows: DataFrame, key: str | Sequence[str] = "ip") -> DataFrame:
    """Number of distinct non-NULL URLs per session (0 when all are NULL)."""
    keys = _keys(key)
    return session_url_rows.groupBy(*keys, "session_id").agg(F.count("url").alias("unique_urls"))


def order_sessions(sessions: DataFrame, key: str | Sequence[str] = "ip") -> DataFrame:
    """Sessions in report order: by key, then session number (a total order)."""
    keys = _keys(key)
    return sessions.orderBy(*[F.col(k).asc() for k in keys], F.col("session_id").asc())
