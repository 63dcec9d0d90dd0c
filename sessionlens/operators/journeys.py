"""What happens to visitors within their sessions: steps through an ordered list of pages, and failed requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.operators import prepare, sessionize, summarize
from sessionlens.schema import DEFAULT_GAP_SECONDS

# Sessions and failed requests meet within the hours that a session may claim.
BUCKET_SECONDS = 3600


def funnel_steps(hits: DataFrame, pages: Sequence[str], key: str = "id", gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Sessions that reach each of ``pages`` (beginnings of URL paths) in order, and how long each step takes.

    A session reaches the first page at its earliest hit on it, and each further
    page at its earliest hit later than that of the step before.  One row per
    page: ``step, page, sessions, share`` (of the sessions at step 1) and
    ``avg_seconds`` since the step before.  Hits without a time count for
    nothing, and repeated ones change nothing.

    Each step is a minimum by session, added up before the shuffle, so a busy
    session's hits never have to meet in one task.
    """
    timed = hits.where(F.col("request_timestamp").isNotNull()).select(key, "request_timestamp", "epoch_s", "url")
    path = F.regexp_extract("url", r"(?s)^.*?://[^/]*(/.*)", 1)
    session = [key, "session_id"]
    found = sessionize.sessionize(timed, key, gap_seconds).select(*session, F.unix_micros("request_timestamp").alias("at"), path.alias("path"))

    reached = found.where(F.col("path").startswith(pages[0])).groupBy(*session).agg(F.min("at").alias("at1"))
    for step, page in enumerate(pages[1:], 2):
        later = found.where(F.col("path").startswith(page)).join(reached.select(*session, f"at{step - 1}"), session)
        later = later.where(F.col("at") > F.col(f"at{step - 1}")).groupBy(*session).agg(F.min("at").alias(f"at{step}"))
        reached = reached.join(later, session, "left")

    steps = range(1, len(pages) + 1)
    counts = [F.count(f"at{i}").alias(f"n{i}") for i in steps]
    seconds = [F.avg((F.col(f"at{i}") - F.col(f"at{i - 1}")) / 1_000_000).alias(f"s{i}") for i in steps[1:]]
    totals = reached.agg(*counts, *seconds)
    share = lambda i: F.when(F.col("n1") > 0, F.col(f"n{i}") / F.col("n1"))
    spent = lambda i: F.col(f"s{i}") if i > 1 else F.lit(None).cast("double")
    names = ("step", "page", "sessions", "share", "avg_seconds")
    values = [(F.lit(i), F.lit(pages[i - 1]), F.col(f"n{i}"), share(i), spent(i)) for i in steps]
    return totals.select(F.inline(F.array(*[F.struct(*[v.alias(n) for v, n in zip(row, names)]) for row in values])))


def interrupted_sessions(raw: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Visitor sessions that met requests which no backend served.

    Such a request belongs to the session of its visitor that began before it
    and ended at most ``gap_seconds`` before it; it never lengthens or joins
    sessions.  One row per session with one: ``id, session_id,
    unserved_requests, first_unserved_time`` and ``gave_up``, true if the
    visitor made no served request after the last of them.  Requests without a
    time, a client or a user agent belong to nobody; repeated rows count each.

    Sessions lie more than ``gap_seconds`` apart, so a request fits one at most.
    They are joined by visitor and hour: neither a visitor's requests nor their
    sessions gather in one task.
    """
    sessions = summarize.session_summaries(prepare.prepare_hits(raw), "id", gap_seconds).where("start_time IS NOT NULL")
    last = F.unix_seconds("end_time") + gap_seconds
    hours = F.sequence(F.floor(F.unix_seconds("start_time") / BUCKET_SECONDS), F.floor(last / BUCKET_SECONDS))
    sessions = sessions.select("id", "session_id", "start_time", "end_time", last.alias("last"), F.explode(hours).alias("hour"))

    failed = prepare.enrich(raw.where("backend = '-' AND client IS NOT NULL AND user_agent IS NOT NULL AND request_timestamp IS NOT NULL"))
    failed = failed.select("id", "request_timestamp", "epoch_s", F.floor(F.col("epoch_s") / BUCKET_SECONDS).alias("hour"))
    met = failed.join(sessions, ["id", "hour"]).where("request_timestamp >= start_time AND epoch_s <= last")
    return met.groupBy("id", "session_id").agg(
        F.count("*").alias("unserved_requests"),
        F.min("request_timestamp").alias("first_unserved_time"),
        (F.max("request_timestamp") > F.max("end_time")).alias("gave_up"),
    )
