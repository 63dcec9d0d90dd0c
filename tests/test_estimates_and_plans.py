"""Approximate answers stay inside their error budgets; plans keep the intended shape."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionlens.jobs import hits, sessions, traffic
from sessionlens.operators import summarize
from sessionlens.plans import daily_reports
from sessionlens.streaming import sessions as streaming


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_approximate_distinct_counts_within_five_percent(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    for approx, exact in (
        (hits.approx_distinct_ips, hits.distinct_ips),
        (hits.approx_distinct_visitors, hits.distinct_visitors),
    ):
        a = approx(spark, data_dir).first()[0]
        e = exact(spark, data_dir).first()[0]
        assert abs(a - e) <= 0.05 * e


def test_duration_quantiles_are_observed_and_near_their_rank(spark, small_dir):
    durations = sorted(
        r[0] for r in sessions.sessions_by_ip(spark, small_dir).where("duration IS NOT NULL").select("duration").collect()
    )
    n = len(durations)
    for row in sessions.session_duration_quantiles(spark, small_dir).collect():
        q, value = row["q"], row["duration_at"]
        ranks = [i + 1 for i, d in enumerate(durations) if d == value]
        assert ranks, value
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_hot_path(spark, small_dir):
    for job in (sessions.sessions_by_ip, sessions.sessionize_by_visitor, sessions.session_urls_by_ip):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_session_summaries_read_once_without_join(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(sessions.sessions_by_ip(spark, small_dir))
        assert plan.count("FileScan parquet") == 1
        assert "Join" not in plan
        assert plan.count("Exchange hashpartitioning") == 2
        per_hit = _plan(sessions.sessionize_by_ip(spark, small_dir))
        assert per_hit.count("FileScan parquet") == 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(hits.distinct_ips(spark, small_dir))
    assert "PushedFilters: [IsNotNull(backend), Not(EqualTo(backend,-))" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "request_processing_time" not in scan


def test_top_list_is_a_top_k_not_a_global_sort(spark, small_dir):
    plan = _plan(sessions.top_ips_by_longest(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


@pytest.fixture
def plain_plans(spark):
    """Plans as first made, with every join shuffled as for large tables."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _shuffles(df) -> int:
    return sum("Exchange " in line and "Reused" not in line for line in _plan(df).splitlines())


def test_streamed_urls_are_shuffled_once_to_be_placed_and_once_to_drop_repeats(spark, plain_plans):
    new = spark.createDataFrame([], "ip string, epoch_s long, url string")
    urls = spark.createDataFrame([], streaming.url_schema("ip"))
    merged = spark.createDataFrame([], "ip string, start_s long, end_s long, end_hour long")
    # One more shuffle brings the sessions to the URLs.
    assert _shuffles(streaming.place_urls(new, urls, merged, "ip")) == 3


def test_streamed_urls_leave_the_last_shuffle_filed_by_hour(spark, plain_plans):
    new = spark.createDataFrame([("a", s, f"/{s % 50}") for s in range(0, 7200, 10)], "ip string, epoch_s long, url string")
    urls = spark.createDataFrame([("a", 0, "/0"), ("a", 0, None)], streaming.url_schema("ip"))
    merged = spark.createDataFrame([("a", 0, 3599, 0), ("a", 3600, 7199, 1)], "ip string, start_s long, end_s long, end_hour long")
    placed = streaming.place_urls(new, urls, merged, "ip")
    assert placed.count() == 5 + 5 + 1
    # All rows of an hour are in one partition, so writing by hour needs no further shuffle.
    where = placed.withColumn("_at", F.spark_partition_id()).groupBy("end_hour").agg(F.count_distinct("_at"))
    assert sorted(map(tuple, where.collect())) == [(0, 1), (1, 1)]


def test_ordered_url_lists_need_no_shuffle_of_their_own_to_drop_repeats(spark, small_dir, plain_plans):
    log = hits.load_hits(spark, small_dir)
    urls = summarize.session_urls(log, "id", numbered=summarize.session_fragments(log, "id"), in_order=True)
    # The hits for the fragments, the fragments by visitor and by hour, the URLs by hour, and the order.
    assert _shuffles(urls) == 5
    rows = [tuple(r) for r in urls.collect()]
    assert rows == sorted(set(rows), key=lambda r: (r[0], r[1], r[2] is not None, (r[2] or "").encode()))
    assert set(rows) == {tuple(r) for r in summarize.session_urls(log, "id").collect()}


def test_page_entries_shuffle_the_hits_three_times(spark, small_dir, plain_plans):
    # Twice to place them in sessions, once to sum them up; then the pages by session and by URL, and the fragments twice.
    assert _shuffles(traffic.page_entries_and_exits(spark, small_dir)) == 7


def test_day_reports_sum_up_kept_sessions_without_a_shuffle(spark, small_dir, plain_plans):
    log = hits.load_hits(spark, small_dir).where("epoch_s IS NOT NULL").withColumn("day", F.lit(dt.date(2026, 5, 4)))
    fragments = summarize.session_fragments(log, ["day", "ip"]).persist()
    kept = summarize.summaries_from_fragments(fragments, ["day", "ip"]).persist()
    mean = daily_reports._reports(log, fragments, kept, "ip", 900)["avgSessionTimePerIp"]
    # The order is the only shuffle besides those under the kept sessions.
    assert _shuffles(mean) == _shuffles(kept) + 1
    kept.unpersist()
    fragments.unpersist()


def test_a_streamed_batch_shuffles_its_hits_once_to_cut_them_into_sessions(spark, small_dir, plain_plans):
    stored = spark.createDataFrame([], streaming.session_schema("id"))
    # The second shuffle brings stored sessions and new fragments together.
    assert _shuffles(streaming.merge_hits(hits.load_hits(spark, small_dir), stored, "id")) == 2
