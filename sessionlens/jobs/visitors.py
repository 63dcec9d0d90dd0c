"""Jobs on who the visitors are: people, crawlers, and distinct visitors over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.jobs.hits import load_hits, with_hits
from sessionlens.operators import visitors
from sessionlens.sources.tables import new_run_folder

SPAN_HOURS = (1, 6, 24, 72)


def visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints that likely belong to one person who changes address or browser."""
    return visitors.visitor_identities(load_hits(spark, data_dir))


CRAWLER_VISITORS_SQL = with_hits(
    """
, seconds AS (SELECT DISTINCT id, epoch_s FROM hits WHERE epoch_s IS NOT NULL),
gaps AS (SELECT id, epoch_s - lag(epoch_s) OVER (PARTITION BY id ORDER BY epoch_s) AS gap FROM seconds),
kept AS (SELECT id, gap FROM gaps WHERE gap >= 10),
totals AS (SELECT id, count(*) AS gaps FROM kept GROUP BY id HAVING count(*) >= 20),
near AS (
  SELECT id, g, count(*) AS n FROM (SELECT id, unnest([gap - 1, gap, gap + 1]) AS g FROM kept)
  WHERE g >= 10 GROUP BY id, g),
best AS (SELECT * FROM near QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, g) = 1)
SELECT id, gaps, g AS usual_gap, n / gaps AS regular_share, n / gaps >= 0.5 AS machine_like FROM totals JOIN best USING (id)
"""
)


def crawler_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors with enough requests to judge, and whether they come at machine-like regular intervals."""
    return visitors.request_rhythm(load_hits(spark, data_dir))


def visitors_in_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct visitors of the 1, 6, 24 and 72 hours up to each hour, from stored hourly summaries."""
    path = new_run_folder(spark, "hourly-visitors")
    visitors.store_hourly_visitors(load_hits(spark, data_dir), path)
    return visitors.visitors_in_spans(spark, path, SPAN_HOURS)
