"""Every job that has a SQL statement of its answer returns exactly that answer.

The statements run in DuckDB over the same Parquet tables; the jobs run on
Spark with their own, differently shaped plans (bucketed sessionizing,
per-second pre-aggregation), so agreement checks the plans, not a copy.
Both the regular sample and the odd sample (nulls, repeats, shared keys)
are used.
"""

from __future__ import annotations

import pytest

from sessionlens.jobs import hits, journeys, profile, runs, sessions, traffic, visitors
from tests.compare import assert_same

CASES = [
    (hits, "client_ip"),
    (hits, "visitor_fingerprint"),
    (hits, "request_url"),
    (hits, "request_latency"),
    (hits, "request_bytes"),
    (hits, "event_seconds"),
    (hits, "served_requests"),
    (hits, "identified_requests"),
    (hits, "distinct_ips"),
    (hits, "distinct_visitors"),
    (hits, "visitors_per_ip"),
    (profile, "distinct_balancers"),
    (profile, "log_time_range"),
    (profile, "invalid_record_count"),
    (profile, "backend_404_status"),
    (profile, "placeholder_requests"),
    (profile, "log_profile"),
    (sessions, "inter_hit_gap"),
    (sessions, "session_boundary"),
    (sessions, "sessionize_by_ip"),
    (sessions, "sessionize_by_visitor"),
    (sessions, "hit_assignments"),
    (sessions, "sessions_by_ip"),
    (sessions, "sessions_by_visitor"),
    (sessions, "session_urls_by_ip"),
    (sessions, "session_urls_by_visitor"),
    (sessions, "unique_url_count_by_ip"),
    (sessions, "unique_url_count_by_visitor"),
    (sessions, "overall_duration_by_ip"),
    (sessions, "overall_duration_by_visitor"),
    (sessions, "avg_duration_per_ip"),
    (sessions, "avg_duration_per_visitor"),
    (sessions, "session_count_by_threshold"),
    (traffic, "active_sessions_by_minute"),
    (traffic, "returning_visitors_by_day"),
    (traffic, "page_entries_and_exits"),
    (traffic, "page_transitions"),
    (traffic, "trending_urls"),
    (visitors, "crawler_visitors"),
    (journeys, "funnel_conversion"),
    (journeys, "interrupted_sessions"),
    (runs, "daily_sessions_by_ip"),
    (runs, "open_session_continuation"),
    (runs, "incremental_sessions_by_ip"),
]

ORDERED = [
    (sessions, "top_ips_by_longest"),
    (sessions, "top_ips_by_average"),
    (sessions, "visitors_by_longest"),
    (sessions, "visitors_by_average"),
]


def _sql(module, name: str) -> str:
    return getattr(module, f"{name.upper()}_SQL")


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, request, sample, module, name):
    data_dir = request.getfixturevalue(sample)
    assert_same(getattr(module, name)(spark, data_dir), data_dir, _sql(module, name))


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("module,name", ORDERED, ids=[c[1] for c in ORDERED])
def test_ranking_matches_sql_in_order(spark, request, sample, module, name):
    data_dir = request.getfixturevalue(sample)
    assert_same(getattr(module, name)(spark, data_dir), data_dir, _sql(module, name), ordered=True)


def test_ordered_sessions_in_report_order(spark, small_dir):
    assert_same(sessions.ordered_sessions(spark, small_dir), small_dir, sessions.ORDERED_SESSIONS_SQL, ordered=True)
