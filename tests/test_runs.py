"""Incremental and day-by-day runs: reruns leave the same tables, one day replaces one day."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sessionlens.jobs import runs, sessions
from sessionlens.jobs.hits import load_hits
from sessionlens.plans import daily, daily_reports, incremental, views
from sessionlens.sources.tables import new_run_folder, read_access_log


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_rerun_leaves_the_same_tables(spark, small_dir):
    open_sessions = spark.read.parquet(os.path.join(small_dir, "open_sessions.parquet"))
    hits = load_hits(spark, small_dir)
    root = new_run_folder(spark, "test-increment")
    first = incremental.run_increment(spark, open_sessions, hits, root)
    second = incremental.run_increment(spark, open_sessions, hits, root)
    for a, b in (
        (first.changes_path, second.changes_path),
        (first.table_path, second.table_path),
        (first.state_path, second.state_path),
    ):
        assert a != b
        _same(spark.read.parquet(a), spark.read.parquet(b))
    state = spark.read.parquet(second.state_path)
    assert state.select("ip").distinct().count() == state.count()
    assert state.join(open_sessions.select("ip"), "ip", "right").where(F.col("session_id").isNull()).count() == 0


def test_continued_sessions_keep_their_number_and_start(spark, small_dir):
    open_sessions = spark.read.parquet(os.path.join(small_dir, "open_sessions.parquet"))
    hits = load_hits(spark, small_dir)
    cont = incremental.continuation(open_sessions, hits).where("continued")
    changes = incremental.continue_sessions(open_sessions, hits)
    kept = cont.join(open_sessions, ["ip", "session_id"]).select("ip", "session_id", "start_time")
    assert kept.count() > 0
    assert kept.join(changes, ["ip", "session_id", "start_time"], "left_anti").count() == 0


def test_rerunning_one_day_replaces_only_that_day(spark, small_dir):
    hits = load_hits(spark, small_dir)
    path = f"{new_run_folder(spark, 'test-daily')}/sessions"
    daily.write_days(hits, path)
    schema = daily.daily_session_summaries(hits).schema
    before = sorted(map(repr, daily.read_days(spark, path, schema).collect()))
    days = sorted({r["day"] for r in daily.read_days(spark, path, schema).select("day").collect()})
    assert len(days) >= 3
    files_before = {d: sorted(os.listdir(os.path.join(path, f"day={d}"))) for d in days}
    daily.write_days(hits, path, days=[days[1]])
    after = sorted(map(repr, daily.read_days(spark, path, schema).collect()))
    assert before == after
    for d in days:
        now = sorted(os.listdir(os.path.join(path, f"day={d}")))
        assert (now == files_before[d]) == (d != days[1])
    assert daily.read_days(spark, path, schema).where(F.to_date("start_time") != F.col("day")).count() == 0


def test_a_rerun_day_without_hits_ends_empty(spark, tiny_dir):
    hits = load_hits(spark, tiny_dir)
    path = f"{new_run_folder(spark, 'test-daily')}/sessions"
    daily.write_days(hits, path)
    schema = daily.daily_session_summaries(hits).schema
    first, *others = sorted({r["day"] for r in daily.read_days(spark, path, schema).select("day").collect()})
    daily.write_days(hits.limit(0), path, days=[first])
    assert {r["day"] for r in daily.read_days(spark, path, schema).collect()} == set(others)


def test_late_hits_leave_the_end_of_a_carried_session(spark):
    # Made-up session from 09:30 to 10:00 and one hit at 09:50 that arrives late.
    at = lambda minute: dt.datetime(2026, 5, 4, 9, minute) if minute < 60 else dt.datetime(2026, 5, 4, 10)
    carried = spark.createDataFrame([("10.0.0.1", 4, at(30), at(60), 5, 1.0, 10)], incremental.OPEN_SESSION_SCHEMA)
    hit = [("10.0.0.1", "/a", at(50), 1.0, 10)]
    hits = spark.createDataFrame(hit, "ip string, url string, request_timestamp timestamp, processing_time double, bytes_exchanged long")
    hits = hits.withColumn("epoch_s", F.unix_seconds("request_timestamp"))
    changed = incremental.continue_sessions(carried, hits)
    row = changed.first()
    assert (row["session_id"], row["total_requests"], row["end_time"], row["duration"]) == (4, 6, at(60), 1800)
    assert incremental.next_open_sessions(carried, changed).first()["last_time"] == at(60)


def test_a_rerun_day_is_replaced_in_all_nine_reports(spark, tiny_dir):
    hits = load_hits(spark, tiny_dir)
    root = new_run_folder(spark, "test-days")
    first = {(r["day"], r["report"]): r["row_count"] for r in daily_reports.write_report_days(hits, root).collect()}
    days = sorted({day for day, _ in first})
    assert len(first) == 9 * len(days) > 9
    sessions = runs.daily_sessions_by_ip(spark, tiny_dir).groupBy("day").count().collect()
    assert {r["day"]: r["count"] for r in sessions} == {d: first[d, "sessonizedLogs"] for d in days}

    again = daily_reports.write_report_days(hits, root, days=[days[0]])
    assert {(r["day"], r["report"]): r["row_count"] for r in again.collect()} == {k: v for k, v in first.items() if k[0] == days[0]}
    assert not daily_reports.write_report_days(hits.where("false"), root, days=[days[0]]).collect()
    left = spark.read.option("header", True).csv(f"{root}/avgSessionTimePerIp").groupBy("day").count().collect()
    assert {r["day"]: r["count"] for r in left} == {d: first[d, "avgSessionTimePerIp"] for d in days[1:]}


@pytest.mark.parametrize(
    "minutes,expected",
    [
        ([560], [(4, 560, 600, 6)]),
        ([510, 605], [(4, 510, 605, 7)]),
        ([400, 450, 580, 615, 640, 700], [(4, 400, 615, 9), (5, 640, 640, 1), (6, 700, 700, 1)]),
        ([616], [(5, 616, 616, 1)]),
    ],
)
def test_all_late_hits_join_the_carried_session(spark, minutes, expected):
    # A made-up session 4 from 09:30 to 10:00 with five requests; times are minutes of the day.
    at = lambda minute: dt.datetime(2026, 5, 4) + dt.timedelta(minutes=minute)
    carried = spark.createDataFrame([("10.0.0.1", 4, at(570), at(600), 5, None, 10)], incremental.OPEN_SESSION_SCHEMA)
    hits = [("10.0.0.1", "/a", at(m), 1.0, 10) for m in minutes]
    hits = spark.createDataFrame(hits, "ip string, url string, request_timestamp timestamp, processing_time double, bytes_exchanged long")
    hits = hits.withColumn("epoch_s", F.unix_seconds("request_timestamp"))
    got = incremental.continue_sessions(carried, hits).orderBy("session_id").collect()
    assert [(r["session_id"], r["start_time"], r["end_time"], r["total_requests"]) for r in got] == [(k, at(a), at(b), n) for k, a, b, n in expected]
    assert [r["duration"] for r in got] == [60 * (b - a) for _, a, b, _ in expected]
    assert sum(r["processing_time"] for r in got) == len(minutes)


def test_views_hold_the_sessions_and_hits_of_both_keys(spark, odd_dir):
    jobs = {"logs": sessions.sessionize_by_ip, "sessonizedLogs": sessions.sessions_by_ip, "logsById": sessions.sessionize_by_visitor, "sessonizedLogsById": sessions.sessions_by_visitor}
    raw = read_access_log(spark, odd_dir)
    for cache in (False, True):
        views.publish(raw, cache=cache)
        _same(spark.sql("SELECT * FROM rawLogs"), raw)
        for name, job in jobs.items():
            shown = spark.table(name)
            assert shown.storageLevel.useMemory == cache
            _same(shown.drop("processing_time"), job(spark, odd_dir).drop("processing_time"))
    spark.catalog.clearCache()
