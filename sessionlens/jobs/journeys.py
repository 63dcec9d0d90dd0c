"""Jobs on what visitors meet within their sessions: a shop's funnel and failed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.jobs.hits import load_hits, with_hits
from sessionlens.jobs.sessions import sessionized_sql, sessions_sql
from sessionlens.operators import journeys
from sessionlens.sources.tables import read_access_log

# Beginnings of the paths from a product to its purchase.
PURCHASE_PAGES = ("/product/", "/cart", "/checkout/")

FUNNEL_CONVERSION_SQL = with_hits(
    sessionized_sql("id")
    + """
, paths AS (
  SELECT id, session_id, epoch_us(request_timestamp) AS us, regexp_extract(url, '^.*?://[^/]*(/.*)', 1, 's') AS path
  FROM numbered WHERE request_timestamp IS NOT NULL),
a AS (SELECT id, session_id, min(us) AS us FROM paths WHERE starts_with(path, '/product/') GROUP BY ALL),
b AS (SELECT id, session_id, min(p.us) AS us, any_value(a.us) AS before FROM paths p JOIN a USING (id, session_id)
  WHERE starts_with(path, '/cart') AND p.us > a.us GROUP BY ALL),
c AS (SELECT id, session_id, min(p.us) AS us, any_value(b.us) AS before FROM paths p JOIN b USING (id, session_id)
  WHERE starts_with(path, '/checkout/') AND p.us > b.us GROUP BY ALL),
steps AS (
  SELECT 1 AS step, '/product/' AS page, count(*) AS sessions, CAST(NULL AS DOUBLE) AS avg_seconds FROM a
  UNION ALL SELECT 2, '/cart', count(*), avg((us - before) / 1000000) FROM b
  UNION ALL SELECT 3, '/checkout/', count(*), avg((us - before) / 1000000) FROM c)
SELECT step, page, sessions, sessions / nullif((SELECT count(*) FROM a), 0) AS share, avg_seconds FROM steps
"""
)


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitor sessions go from a product to the cart and to the checkout, and how long they take."""
    return journeys.funnel_steps(load_hits(spark, data_dir), PURCHASE_PAGES)


INTERRUPTED_SESSIONS_SQL = with_hits(
    sessionized_sql("id")
    + sessions_sql("id")
    + """
, failed AS (
  SELECT md5(split_part(client, ':', 1) || user_agent) AS id, request_timestamp, epoch_us(request_timestamp) // 1000000 AS epoch_s
  FROM access_log WHERE backend = '-' AND client IS NOT NULL AND user_agent IS NOT NULL AND request_timestamp IS NOT NULL),
timed AS (SELECT id, session_id, start_time, end_time FROM sessions WHERE start_time IS NOT NULL),
latest AS (
  SELECT f.id, f.request_timestamp, f.epoch_s, s.session_id, s.end_time
  FROM failed f ASOF JOIN timed s ON f.id = s.id AND f.request_timestamp >= s.start_time)
SELECT id, session_id, count(*) AS unserved_requests, min(request_timestamp) AS first_unserved_time,
  max(request_timestamp) > any_value(end_time) AS gave_up
FROM latest WHERE epoch_s <= epoch_us(end_time) // 1000000 + 900 GROUP BY id, session_id
"""
)


def interrupted_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor sessions that met requests no backend served, and whether the visitor gave up."""
    return journeys.interrupted_sessions(read_access_log(spark, data_dir))
