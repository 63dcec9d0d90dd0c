"""Jobs that sessionize cleaned hits and report on the sessions.

A session is a run of one visitor's hits with no idle gap longer than the
threshold (900 s by default), measured between whole seconds.  The visitor
is either the client IP or the fingerprint of IP and user agent; every job
here exists for both keys and shares one implementation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.jobs.hits import load_hits, with_hits
from sessionlens.operators import engagement, sessionize, summarize, thresholds
from sessionlens.schema import DEFAULT_GAP_SECONDS

# Number of IPs in the engagement top lists.
TOP_IPS = 100


def sessionized_sql(key: str, gap_seconds: int = DEFAULT_GAP_SECONDS) -> str:
    """CTEs ``flagged`` and ``numbered`` after ``hits``: every hit with its session_id."""
    order = f"PARTITION BY {key} ORDER BY epoch_s NULLS FIRST"
    return f"""
, flagged AS (
  SELECT *, CASE WHEN epoch_s - lag(epoch_s) OVER ({order}) <= {gap_seconds} THEN 0 ELSE 1 END AS new_session
  FROM hits),
numbered AS (
  SELECT * EXCLUDE (new_session),
    CAST(sum(new_session) OVER ({order} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_id
  FROM flagged)
"""


def sessions_sql(key: str, gap_seconds: int = DEFAULT_GAP_SECONDS) -> str:
    """CTE ``sessions`` after ``numbered``: one summary row per key and session."""
    return f"""
, sessions AS (
  SELECT {key}, session_id, count(url) AS total_requests,
    min(request_timestamp) AS start_time, max(request_timestamp) AS end_time,
    max(epoch_s) - min(epoch_s) AS duration,
    sum(processing_time) AS processing_time,
    CAST(sum(bytes_exchanged) AS BIGINT) AS bytes_exchanged
  FROM numbered GROUP BY {key}, session_id)
"""


def _sessions_query(key: str, select: str) -> str:
    return with_hits(sessionized_sql(key) + sessions_sql(key) + select)


# --- sessionizing -----------------------------------------------------------

INTER_HIT_GAP_SQL = with_hits(
    "SELECT ip, epoch_s, epoch_s - lag(epoch_s) OVER (PARTITION BY ip ORDER BY epoch_s NULLS FIRST) "
    "AS time_difference FROM hits"
)


def inter_hit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds between each IP's consecutive hits."""
    return sessionize.hit_gaps(load_hits(spark, data_dir).select("ip", "epoch_s"), "ip")


SESSION_BOUNDARY_SQL = with_hits(
    ", gaps AS (SELECT ip, epoch_s, epoch_s - lag(epoch_s) OVER (PARTITION BY ip ORDER BY epoch_s NULLS FIRST) "
    "AS time_difference FROM hits)\n"
    "SELECT *, CASE WHEN time_difference <= 900 THEN 0 ELSE 1 END AS new_session FROM gaps"
)


def session_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each IP hit that opens a new session under the 900-second rule."""
    gaps = sessionize.hit_gaps(load_hits(spark, data_dir).select("ip", "epoch_s"), "ip")
    return sessionize.session_boundaries(gaps, DEFAULT_GAP_SECONDS)


SESSIONIZE_BY_IP_SQL = with_hits(sessionized_sql("ip") + "SELECT * FROM numbered")


def sessionize_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned hit with the number of its client-IP session."""
    return sessionize.sessionize(load_hits(spark, data_dir), "ip")


SESSIONIZE_BY_VISITOR_SQL = with_hits(sessionized_sql("id") + "SELECT * FROM numbered")


def sessionize_by_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned hit with the number of its fingerprint session."""
    return sessionize.sessionize(load_hits(spark, data_dir), "id")


HIT_ASSIGNMENTS_SQL = with_hits(sessionized_sql("ip") + "SELECT ip, id, request_timestamp, session_id FROM numbered")


def hit_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit with its IP session number, for inspection."""
    hits = load_hits(spark, data_dir).select("ip", "id", "request_timestamp", "epoch_s")
    return sessionize.sessionize(hits, "ip").select("ip", "id", "request_timestamp", "session_id")


# --- session summaries -------------------------------------------------------


def _summaries(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return summarize.session_summaries(load_hits(spark, data_dir), key)


SESSIONS_BY_IP_SQL = _sessions_query("ip", "SELECT * FROM sessions")


def sessions_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each IP session: requests, start, end, duration, latency and bytes."""
    return _summaries(spark, data_dir, "ip")


SESSIONS_BY_VISITOR_SQL = _sessions_query("id", "SELECT * FROM sessions")


def sessions_by_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each fingerprint session."""
    return _summaries(spark, data_dir, "id")


ORDERED_SESSIONS_SQL = SESSIONS_BY_IP_SQL + "\nORDER BY ip, session_id"


def ordered_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """IP session summaries in report order: by IP, then session number."""
    return summarize.order_sessions(_summaries(spark, data_dir, "ip"), "ip")


SESSION_URLS_BY_IP_SQL = with_hits(sessionized_sql("ip") + "SELECT DISTINCT ip, session_id, url FROM numbered")


def session_urls_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct URLs visited in each IP session."""
    return summarize.session_urls(load_hits(spark, data_dir).select("ip", "epoch_s", "url"), "ip")


SESSION_URLS_BY_VISITOR_SQL = with_hits(sessionized_sql("id") + "SELECT DISTINCT id, session_id, url FROM numbered")


def session_urls_by_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct URLs visited in each fingerprint session."""
    return summarize.session_urls(load_hits(spark, data_dir).select("id", "epoch_s", "url"), "id")


UNIQUE_URL_COUNT_BY_IP_SQL = with_hits(
    sessionized_sql("ip") + "SELECT ip, session_id, count(DISTINCT url) AS unique_urls FROM numbered GROUP BY ALL"
)


def unique_url_count_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct URLs in each IP session."""
    return summarize.unique_url_counts(session_urls_by_ip(spark, data_dir), "ip")


UNIQUE_URL_COUNT_BY_VISITOR_SQL = with_hits(
    sessionized_sql("id") + "SELECT id, session_id, count(DISTINCT url) AS unique_urls FROM numbered GROUP BY ALL"
)


def unique_url_count_by_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct URLs in each fingerprint session."""
    return summarize.unique_url_counts(session_urls_by_visitor(spark, data_dir), "id")


# --- session time and engagement --------------------------------------------

OVERALL_DURATION_BY_IP_SQL = _sessions_query("ip", "SELECT avg(duration) AS avg_duration FROM sessions")


def overall_duration_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration over all IP sessions."""
    return engagement.overall_average_duration(_summaries(spark, data_dir, "ip"))


OVERALL_DURATION_BY_VISITOR_SQL = _sessions_query("id", "SELECT avg(duration) AS avg_duration FROM sessions")


def overall_duration_by_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration over all fingerprint sessions."""
    return engagement.overall_average_duration(_summaries(spark, data_dir, "id"))


AVG_DURATION_PER_IP_SQL = _sessions_query("ip", "SELECT ip, avg(duration) AS avg_duration FROM sessions GROUP BY ip")


def avg_duration_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean session duration of each IP."""
    return engagement.average_duration_per_key(_summaries(spark, data_dir, "ip"), "ip")


AVG_DURATION_PER_VISITOR_SQL = _sessions_query(
    "id", "SELECT id, avg(duration) AS avg_duration FROM sessions GROUP BY id"
)


def avg_duration_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean session duration of each fingerprint."""
    return engagement.average_duration_per_key(_summaries(spark, data_dir, "id"), "id")


def _ranking_sql(key: str, measure: str, name: str, limit: int | None) -> str:
    cut = f" LIMIT {limit}" if limit is not None else ""
    return _sessions_query(
        key,
        f"SELECT {key}, {measure}(duration) AS {name} FROM sessions GROUP BY {key} "
        f"ORDER BY {name} DESC NULLS LAST, {key} ASC{cut}",
    )


TOP_IPS_BY_LONGEST_SQL = _ranking_sql("ip", "max", "session_duration", TOP_IPS)


def top_ips_by_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 IPs with the longest sessions."""
    return engagement.most_engaged(_summaries(spark, data_dir, "ip"), "ip", by="max", limit=TOP_IPS)


TOP_IPS_BY_AVERAGE_SQL = _ranking_sql("ip", "avg", "avg_duration", TOP_IPS)


def top_ips_by_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 IPs with the longest mean session."""
    return engagement.most_engaged(_summaries(spark, data_dir, "ip"), "ip", by="avg", limit=TOP_IPS)


VISITORS_BY_LONGEST_SQL = _ranking_sql("id", "max", "session_duration", None)


def visitors_by_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fingerprints ranked by their longest session."""
    return engagement.most_engaged(_summaries(spark, data_dir, "id"), "id", by="max")


VISITORS_BY_AVERAGE_SQL = _ranking_sql("id", "avg", "avg_duration", None)


def visitors_by_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fingerprints ranked by their mean session duration."""
    return engagement.most_engaged(_summaries(spark, data_dir, "id"), "id", by="avg")


def session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and tail percentiles of IP session durations."""
    return engagement.duration_quantiles(_summaries(spark, data_dir, "ip").select("duration"))


SESSION_COUNT_BY_THRESHOLD_SQL = with_hits(
    """
, thresholds AS (SELECT unnest([300, 900, 1800, 3600]) AS threshold_s),
flagged AS (
  SELECT h.ip, h.epoch_s, t.threshold_s,
    CASE WHEN h.epoch_s - lag(h.epoch_s) OVER (PARTITION BY t.threshold_s, h.ip ORDER BY h.epoch_s NULLS FIRST)
      <= t.threshold_s THEN 0 ELSE 1 END AS new_session
  FROM hits h, thresholds t),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY threshold_s, ip ORDER BY epoch_s NULLS FIRST
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_id
  FROM flagged),
sessions AS (
  SELECT threshold_s, ip, session_id, max(epoch_s) - min(epoch_s) AS duration
  FROM numbered GROUP BY ALL)
SELECT CAST(threshold_s AS BIGINT) AS threshold_s, count(*) AS sessions, avg(duration) AS avg_duration
FROM sessions GROUP BY threshold_s
"""
)


def session_count_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean length of IP sessions at thresholds of 5, 15, 30 and 60 minutes."""
    hits = load_hits(spark, data_dir).select("ip", "epoch_s")
    return thresholds.session_counts_by_threshold(hits, "ip", thresholds.DEFAULT_THRESHOLDS)
