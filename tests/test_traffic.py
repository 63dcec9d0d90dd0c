"""Balancer health against exact ranks, and page paths whose result is written out."""

from __future__ import annotations

import datetime as dt

import pytest

from sessionlens.jobs import traffic as jobs
from sessionlens.operators import traffic
from tests.compare import duckdb_rows

EXACT_HEALTH_SQL = """
WITH timed AS (
  SELECT *, to_timestamp(epoch_us(request_timestamp) // 3600000000 * 3600) AS hour,
    coalesce(backend = '-', false) OR coalesce(request_processing_time = -1, false)
      OR coalesce(backend_processing_time = -1, false) OR coalesce(response_processing_time = -1, false) AS bad,
    request_processing_time + backend_processing_time + response_processing_time AS latency
  FROM access_log WHERE request_timestamp IS NOT NULL)
SELECT elb, hour, count(*), count(*) FILTER (bad), count(*) FILTER (elb_status_code BETWEEN 400 AND 499),
  count(*) FILTER (elb_status_code BETWEEN 500 AND 599), sum(received_bytes + sent_bytes),
  coalesce(list_sort(list(latency) FILTER (NOT bad AND latency IS NOT NULL)), []) AS latencies
FROM timed GROUP BY elb, hour
"""


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_balancer_health_has_exact_counts_and_close_ranks(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    expected = {r[:2]: r[2:] for r in duckdb_rows(data_dir, EXACT_HEALTH_SQL)[1]}
    rows = jobs.balancer_health_by_hour(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for elb, hour, *counts, p50, p95 in map(tuple, rows):
        *exact, latencies = expected[elb, hour.replace(tzinfo=dt.timezone.utc)]
        assert counts == exact
        n = len(latencies)
        for q, value in ((0.5, p50), (0.95, p95)):
            if not n:
                assert value is None
                continue
            ranks = [i + 1 for i, x in enumerate(latencies) if x == value]
            assert ranks and ranks[0] - q * n <= 1 + 0.01 * n and q * n - ranks[-1] <= 1 + 0.01 * n


def test_page_paths_of_a_small_session(spark):
    # Made-up hits: a reload, a repeated row, two pages in one instant, a hit without a URL that bridges a gap,
    # and a second session.
    base = dt.datetime(2026, 5, 4)
    seen = [(0, "/a"), (0, "/a"), (30, "/a"), (59, "/c"), (59, "/b"), (70, "/a"), (900, None), (1700, "/b"), (9000, "/a")]
    rows = [("v", int(base.replace(tzinfo=dt.timezone.utc).timestamp()) + s, base + dt.timedelta(seconds=s), url) for s, url in seen]
    hits = spark.createDataFrame(rows, "id string, epoch_s long, request_timestamp timestamp, url string")
    views = traffic.page_views(hits)
    steps = {tuple(r) for r in traffic.page_transitions(views).collect()}
    assert steps == {("/a", "/b", 2, 1), ("/b", "/c", 1, 1), ("/c", "/a", 1, 1)}
    pages = {tuple(r) for r in traffic.page_entries_and_exits(views).collect()}
    assert pages == {("/a", 5, 2, 2, 1, 1), ("/b", 2, 1, 0, 1, 0), ("/c", 1, 1, 0, 0, 0)}
