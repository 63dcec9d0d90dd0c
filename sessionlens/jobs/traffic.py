"""Jobs on traffic: sessions in progress, balancer health, returning visitors and the paths between pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.jobs.hits import load_hits, with_hits
from sessionlens.jobs.sessions import sessionized_sql, sessions_sql
from sessionlens.operators import series, summarize, traffic
from sessionlens.sources.tables import new_run_folder, read_access_log, stored

ACTIVE_SESSIONS_BY_MINUTE_SQL = with_hits(
    sessionized_sql("id")
    + sessions_sql("id")
    + """
, spans AS (
  SELECT epoch_us(start_time) // 60000000 AS a, epoch_us(end_time) // 60000000 AS b
  FROM sessions WHERE start_time IS NOT NULL),
minutes AS (SELECT a, b, unnest(range(a, b + 1)) AS m FROM spans)
SELECT to_timestamp(m * 60) AS minute, count(*) AS active_sessions,
  count(*) FILTER (m = a) AS started_sessions, count(*) FILTER (m = b) AS ended_sessions
FROM minutes GROUP BY m
"""
)


def active_sessions_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor sessions in progress, starting and ending in each minute, for capacity planning."""
    return traffic.active_sessions_by_minute(summarize.session_summaries(load_hits(spark, data_dir), "id"))


def balancer_health_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly traffic, errors and latency of each load balancer."""
    return traffic.balancer_health_by_hour(read_access_log(spark, data_dir))


RETURNING_VISITORS_BY_DAY_SQL = with_hits(
    """
, seen AS (SELECT DISTINCT id, CAST(timezone('UTC', request_timestamp) AS DATE) AS day
  FROM hits WHERE request_timestamp IS NOT NULL),
firsts AS (SELECT id, min(day) AS first_day FROM seen GROUP BY id),
sizes AS (SELECT first_day, count(*) AS everyone FROM firsts GROUP BY first_day)
SELECT first_day, day, count(*) AS visitors, count(*) / any_value(everyone) AS share
FROM seen JOIN firsts USING (id) JOIN sizes USING (first_day) GROUP BY first_day, day
"""
)


def returning_visitors_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitors first seen on one day come back on each later day."""
    return traffic.returning_visitors_by_day(load_hits(spark, data_dir))


PAGE_ENTRIES_AND_EXITS_SQL = with_hits(
    sessionized_sql("id")
    + """
, views AS (SELECT id, session_id, request_timestamp AS ts, url FROM numbered
  WHERE request_timestamp IS NOT NULL AND url IS NOT NULL),
ends AS (SELECT id, session_id, arg_min(url, (ts, url)) AS entry, arg_max(url, (ts, url)) AS leave,
  count(DISTINCT url) AS pages FROM views GROUP BY ALL)
SELECT url, count(*) AS requests, count(DISTINCT (id, session_id)) AS sessions,
  count(DISTINCT (id, session_id)) FILTER (url = entry) AS entries,
  count(DISTINCT (id, session_id)) FILTER (url = leave) AS exits,
  count(DISTINCT (id, session_id)) FILTER (pages = 1) AS single_page_sessions
FROM views JOIN ends USING (id, session_id) GROUP BY url
"""
)


def page_entries_and_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each URL, how many visitor sessions see it, start on it, end on it or see nothing else."""
    return traffic.page_entries_and_exits(traffic.page_hits(load_hits(spark, data_dir)))


PAGE_TRANSITIONS_SQL = with_hits(
    sessionized_sql("id")
    + """
, steps AS (
  SELECT id, session_id, lag(url) OVER (PARTITION BY id, session_id ORDER BY request_timestamp, url) AS from_url,
    url AS to_url
  FROM numbered WHERE request_timestamp IS NOT NULL AND url IS NOT NULL)
SELECT from_url, to_url, count(*) AS transitions, count(DISTINCT (id, session_id)) AS sessions
FROM steps WHERE from_url <> to_url GROUP BY from_url, to_url
"""
)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors go from one URL directly to another within a session."""
    return traffic.page_transitions(traffic.page_views(load_hits(spark, data_dir)))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages ranked by how strongly visitors' paths lead to them, not only by how often they are requested."""
    return traffic.page_importance(stored(page_transitions(spark, data_dir), "transitions"))


def latency_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours at which a load balancer became lastingly slower or faster."""
    return series.latency_shifts(read_access_log(spark, data_dir))


def load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests expected in each minute after the first day, from the minutes before it, beside the real ones.

    The model is saved for later runs, and next to it, as the table ``errors``,
    its mean squared error and that of expecting the minute before again.
    """
    history = stored(series.load_history(series.requests_by_minute(read_access_log(spark, data_dir))), "load-history")
    later = F.col("nth") >= series.DAY_MINUTES
    if history.where(later).isEmpty():
        return spark.createDataFrame([], "minute timestamp, requests bigint, forecast double")
    root, model = new_run_folder(spark, "load-forecast"), series.fit_load(history)
    model.save(f"{root}/model")
    expected = series.forecast_load(history, model).where(later)
    error = lambda name: F.avg((F.col(name) - F.col("requests")) ** 2)
    expected.agg(error("forecast").alias("forecast"), error("last_1").alias("previous_minute")).write.parquet(f"{root}/errors")
    return expected.select("minute", "requests", "forecast")


TRENDING_URLS_SQL = with_hits(
    """
, counts AS (
  SELECT epoch_us(request_timestamp) // 3600000000 AS h, url, count(*) AS requests
  FROM hits WHERE request_timestamp IS NOT NULL AND url IS NOT NULL GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY requests DESC, url) AS position FROM counts QUALIFY position <= 10)
SELECT to_timestamp(b.h * 3600) AS hour, position, b.url, b.requests, coalesce(p.requests, 0) AS previous_requests
FROM best b LEFT JOIN counts p ON p.url = b.url AND p.h = b.h - 1
"""
)


def trending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most requested URLs of each hour, and how often they were requested in the hour before."""
    return traffic.trending_urls(load_hits(spark, data_dir))
