"""Traffic measures over hits and sessions: load over time, balancer health, returning visitors, page paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens import functions as SF
from sessionlens.operators.sessionize import hit_fragments, place_in_sessions
from sessionlens.schema import DEFAULT_GAP_SECONDS
from sessionlens.sources.tables import stored


def _floor_time(ts: str, seconds: int) -> Column:
    """Number of whole periods of ``seconds`` since the epoch, whatever the session's time zone."""
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(seconds))


def active_sessions_by_minute(sessions: DataFrame) -> DataFrame:
    """Sessions in progress, starting and ending in each UTC minute with an active session.

    A session is active from the minute of its first hit to that of its last.
    Each task adds up the minutes of its own sessions before the shuffle, so
    what is shuffled grows with the minutes that the log spans.  Sessions
    without a time are left out.
    """
    first, last = _floor_time("start_time", 60), _floor_time("end_time", 60)
    timed = sessions.where(F.col("start_time").isNotNull()).select(first.alias("first"), last.alias("last"))
    minutes = timed.select("first", "last", F.explode(F.sequence("first", "last")).alias("m"))
    counts = minutes.groupBy("m").agg(
        F.count(F.lit(1)).alias("active_sessions"),
        F.count_if(F.col("m") == F.col("first")).alias("started_sessions"),
        F.count_if(F.col("m") == F.col("last")).alias("ended_sessions"),
    )
    minute = F.timestamp_seconds(F.col("m") * 60).alias("minute")
    return counts.select(minute, "active_sessions", "started_sessions", "ended_sessions")


def balancer_health_by_hour(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Requests, errors, bytes and latency quantiles of each balancer and UTC hour.

    Repeated rows count each time; rows without a time are left out.  Latency
    is taken over valid records with all three processing times, and its
    quantiles are observed values whose rank is off by at most ``1/accuracy``
    of those records.
    """
    status = F.col("elb_status_code")
    latency = F.when(~SF.invalid_record(), SF.processing_time())
    hours = raw.where(F.col("request_timestamp").isNotNull()).withColumn("_hour", _floor_time("request_timestamp", 3600))
    health = hours.groupBy("elb", "_hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(SF.invalid_record()).alias("invalid_requests"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
        F.sum(SF.bytes_exchanged()).cast("bigint").alias("bytes_exchanged"),
        F.percentile_approx(latency, F.array(F.lit(0.5), F.lit(0.95)), accuracy).alias("_latency"),
    )
    return health.select(
        "elb",
        F.timestamp_seconds(F.col("_hour") * 3600).alias("hour"),
        "requests",
        "invalid_requests",
        "client_errors",
        "server_errors",
        "bytes_exchanged",
        F.get("_latency", F.lit(0)).alias("p50_latency"),
        F.get("_latency", F.lit(1)).alias("p95_latency"),
    )


def returning_visitors_by_day(hits: DataFrame, key: str = "id") -> DataFrame:
    """Of the visitors first seen on one UTC day, how many have a hit on that and each later day.

    One shuffle gathers each visitor's days, of which there are at most as
    many as the log spans.  ``share`` is relative to all visitors of the first day.
    """
    days = hits.where(F.col("epoch_s").isNotNull()).groupBy(key).agg(F.collect_set(SF.utc_day("epoch_s")).alias("days"))
    seen = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = seen.groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("visitors"))
    # Every visitor is there on the first day, so that count is the largest.
    everyone = F.max("visitors").over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("visitors") / everyone)


def page_hits(hits: DataFrame, key: str = "id", gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """``key, session_id, request_timestamp, url`` of each hit with a time and a URL, and ``views``, 1 for each.

    Sessions are formed from all hits.
    """
    seen = hits.where(F.col("epoch_s").isNotNull() & F.col("url").isNotNull())
    seen = seen.select(key, "epoch_s", "request_timestamp", "url")
    placed = place_in_sessions(seen, hit_fragments(hits, key, gap_seconds), key)
    return placed.select(key, "session_id", "request_timestamp", "url", F.lit(1).alias("views"))


def page_views(hits: DataFrame, key: str = "id", gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Distinct :func:`page_hits` with ``views``, the hits that are equal in all four columns."""
    placed = page_hits(hits, key, gap_seconds)
    return placed.groupBy(key, "session_id", "request_timestamp", "url").agg(F.count(F.lit(1)).alias("views"))


def page_entries_and_exits(views: DataFrame, key: str = "id") -> DataFrame:
    """Hits and sessions of each URL, and the sessions that start on it, end on it or see no other.

    ``views`` come from :func:`page_hits` or :func:`page_views`; a session's
    hits are ordered by time, then URL.  They are summed up to one row per
    session and URL first, so the window over a session holds its distinct pages only.
    """
    pages = views.groupBy(key, "session_id", "url").agg(
        F.sum("views").alias("requests"),
        F.min("request_timestamp").alias("first_ts"),
        F.max("request_timestamp").alias("last_ts"),
    )
    session = Window.partitionBy(key, "session_id")
    marked = pages.select(
        "url",
        "requests",
        F.min(F.struct("first_ts", "url")).over(session)["url"].alias("first"),
        F.max(F.struct("last_ts", "url")).over(session)["url"].alias("last"),
        F.count(F.lit(1)).over(session).alias("pages"),
    )
    return marked.groupBy("url").agg(
        F.sum("requests").alias("requests"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("first") == F.col("url")).alias("entries"),
        F.count_if(F.col("last") == F.col("url")).alias("exits"),
        F.count_if(F.col("pages") == 1).alias("single_page_sessions"),
    )


def page_transitions(views: DataFrame, key: str = "id") -> DataFrame:
    """How often, and in how many sessions, one URL directly follows another.

    ``views`` come from :func:`page_views`; a session's hits are ordered by
    time, then URL, and reloads are no transition.  Neighbours are found
    within each minute of a session; a second window joins up the first and
    last view of each minute, so no window holds all hits of a busy visitor.
    """
    order = ["request_timestamp", "url"]
    in_minute = Window.partitionBy(key, "session_id", "_minute").orderBy(*order)
    near = views.withColumn("_minute", _floor_time("request_timestamp", 60))
    near = near.withColumn("_before", F.lag("url").over(in_minute)).withColumn("_after", F.lead("url").over(in_minute))
    edges = near.where(F.col("_before").isNull() | F.col("_after").isNull())
    across = edges.withColumn("from_url", F.lag("url").over(Window.partitionBy(key, "session_id").orderBy(*order)))
    across = across.where(F.col("_before").isNull())
    inside = near.where(F.col("_before").isNotNull()).withColumn("from_url", F.col("_before"))
    columns = [key, "session_id", "from_url", F.col("url").alias("to_url")]
    steps = inside.select(*columns).unionByName(across.select(*columns)).where("from_url <> to_url")
    by_session = steps.groupBy(key, "session_id", "from_url", "to_url").agg(F.count(F.lit(1)).alias("n"))
    return by_session.groupBy("from_url", "to_url").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("sessions")
    )


def page_importance(transitions: DataFrame, follow: float = 0.85, error: float = 0.002) -> DataFrame:
    """``url, importance``: share of an endless walk over the pages that each of them gets.

    At each step the walk follows one of the page's ``transitions`` (from
    :func:`page_transitions`) with probability ``follow``, in proportion to
    their number, and otherwise jumps to any page; from a page without any it
    always jumps.  Shares add up to 1, each within about ``2 * error`` of its own size.

    A page's share is in proportion to the sum of all walks that lead to it, so
    each round adds the walks that are one step longer.  How much these shrank
    at least and at most in a round also bounds all longer ones, which are then
    estimated at once; most logs need far fewer rounds than adding them up would.
    """
    urls = transitions.select(F.explode(F.array("from_url", "to_url")).alias("url")).distinct()
    pages = stored(urls.withColumn("page", F.monotonically_increasing_id()), "pages")
    leaving = transitions.groupBy("from_url").agg(F.sum("transitions").alias("all"))
    shares = transitions.join(leaving, "from_url").select("from_url", "to_url", (F.col("transitions") / F.col("all") * follow).alias("share"))
    shares = shares.join(pages.select(F.col("url").alias("from_url"), "page"), "from_url")
    shares = stored(shares.join(pages.select(F.col("url").alias("to_url"), F.col("page").alias("to")), "to_url").select("page", "to", "share"), "links")

    walks = pages.select("page", F.lit(1.0).alias("sum"), F.lit(1.0).alias("last"))
    while True:
        longer = shares.join(walks, "page").groupBy(F.col("to").alias("page")).agg(F.sum(F.col("share") * F.col("last")).alias("next"))
        added = F.coalesce("next", F.lit(0.0))
        shrunk = F.when(F.col("last") > 0, added / F.col("last")).alias("shrunk")
        walks = stored(walks.join(longer, "page", "left").select("page", (F.col("sum") + added).alias("sum"), added.alias("last"), shrunk), "walks")
        least, most, part, total = walks.agg(F.min("shrunk"), F.max("shrunk"), F.max(F.col("last") / F.col("sum")), F.sum("last")).first()
        if not total or total * follow / (1 - follow) <= error:
            rest = 0.0
            break
        if most < 1:
            low, high = least / (1 - least), most / (1 - most)
            if part * (high - low) / 2 <= error:
                rest = (low + high) / 2
                break
    sums = walks.select("page", (F.col("sum") + F.col("last") * rest).alias("sum"))
    everything = sums.agg(F.sum("sum")).first()[0]
    return pages.join(sums, "page").select("url", (F.col("sum") / F.lit(everything)).alias("importance"))


def trending_urls(hits: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most requested URLs of each UTC hour, with their requests in the hour before.

    One row per hour and position: ``hour, position, url, requests,
    previous_requests`` (0 if there were none).  Ties go by URL.  Hits without
    a time or a URL are left out; repeated rows count each time.

    Requests are counted before the shuffle, and each task keeps only its own
    best of an hour before they are ranked together.
    """
    timed = hits.where(F.col("request_timestamp").isNotNull() & F.col("url").isNotNull())
    counts = timed.groupBy(_floor_time("request_timestamp", 3600).alias("h"), "url").agg(F.count(F.lit(1)).alias("requests"))
    by_url = Window.partitionBy("url").orderBy("h")
    before = F.when(F.lag("h").over(by_url) == F.col("h") - 1, F.lag("requests").over(by_url))
    counts = counts.withColumn("previous_requests", F.coalesce(before, F.lit(0)))
    position = F.row_number().over(Window.partitionBy("h").orderBy(F.desc("requests"), "url"))
    best = counts.withColumn("position", position).where(F.col("position") <= top)
    return best.select(F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "position", "url", "requests", "previous_requests")
