"""Sessionizing rules on hand-made hits, and properties on the sample log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionlens.jobs.hits import load_hits
from sessionlens.operators import sessionize, summarize, thresholds

BASE = dt.datetime(2026, 5, 4, 0, 0, 0)


def _hits(spark, rows):
    """Hits from (key, seconds after BASE or None, url) triples."""
    data = [(k, None if s is None else BASE + dt.timedelta(seconds=s), u) for k, s, u in rows]
    df = spark.createDataFrame(data, "ip string, request_timestamp timestamp, url string")
    return df.select(
        "ip",
        "request_timestamp",
        "url",
        F.unix_seconds("request_timestamp").alias("epoch_s"),
        F.lit(0.5).alias("processing_time"),
        F.lit(10).cast("bigint").alias("bytes_exchanged"),
    )


def _ids(df):
    return sorted(((r["ip"], r["epoch_s"], r["session_id"]) for r in df.collect()), key=repr)


def test_threshold_edges_and_whole_seconds(spark):
    rows = [
        ("a", 0.0, "/1"),
        ("a", 900.9, "/2"),  # whole seconds 0 and 900: gap 900 continues
        ("a", 1801.0, "/3"),  # gap 901 opens a session
        ("a", 1801.5, None),  # same second shares the session
        ("b", 0.9, "/1"),
        ("b", 901.0, "/1"),  # whole seconds 0 and 901: gap 901 opens
    ]
    out = sessionize.sessionize(_hits(spark, rows), "ip")
    got = sorted((r["ip"], r["epoch_s"] - int(BASE.replace(tzinfo=dt.timezone.utc).timestamp()), r["session_id"]) for r in out.collect())
    assert got == [("a", 0, 1), ("a", 900, 1), ("a", 1801, 2), ("a", 1801, 2), ("b", 0, 1), ("b", 901, 2)]


def test_null_times_come_first(spark):
    rows = [("a", None, "/x"), ("a", None, "/y"), ("a", 10, "/z"), ("a", 5000, "/z")]
    out = summarize.session_summaries(_hits(spark, rows), "ip").orderBy("session_id").collect()
    assert [r["session_id"] for r in out] == [2, 3, 4]
    assert out[0]["duration"] is None and out[0]["start_time"] is None and out[0]["total_requests"] == 2
    assert [r["duration"] for r in out[1:]] == [0, 0]


def test_sessions_cross_bucket_edges_and_never_split_at_midnight(spark):
    # One hit every 800 s for two days: one session however the buckets fall.
    rows = [("hot", 800 * i, f"/{i % 7}") for i in range(220)]
    for bucket in (60, 3600, 86400):
        out = summarize.session_summaries(_hits(spark, rows), "ip", bucket_seconds=bucket).collect()
        assert len(out) == 1 and out[0]["duration"] == 800 * 219 and out[0]["total_requests"] == 220


def test_result_does_not_depend_on_bucket_width_or_partitioning(spark, small_dir):
    hits = load_hits(spark, small_dir)
    base = summarize.session_summaries(hits, "ip")
    for bucket, parts in ((60, 3), (7200, 17), (86400 * 7, 1)):
        other = summarize.session_summaries(hits.repartition(parts), "ip", bucket_seconds=bucket)
        rounded = [F.round("processing_time", 6).alias("processing_time") if c == "processing_time" else c for c in base.columns]
        assert base.select(rounded).exceptAll(other.select(rounded)).count() == 0
        assert other.count() == base.count()
    assert _ids(sessionize.sessionize(hits.select("ip", "epoch_s"), "ip", bucket_seconds=60)) == _ids(
        sessionize.sessionize(hits.select("ip", "epoch_s"), "ip")
    )


def test_gaps_inside_sessions_and_between_them(spark, small_dir):
    hits = load_hits(spark, small_dir).select("ip", "epoch_s").where("epoch_s IS NOT NULL")
    numbered = sessionize.sessionize(hits, "ip")
    stats = numbered.groupBy("ip", "session_id").agg(F.min("epoch_s").alias("lo"), F.max("epoch_s").alias("hi"))
    from pyspark.sql import Window

    w = Window.partitionBy("ip").orderBy("session_id")
    between = stats.select((F.col("lo") - F.lag("hi").over(w)).alias("gap")).where("gap IS NOT NULL")
    assert between.where("gap <= 900").count() == 0
    inside = numbered.select("ip", "session_id", "epoch_s").distinct()
    w2 = Window.partitionBy("ip", "session_id").orderBy("epoch_s")
    assert inside.select((F.col("epoch_s") - F.lag("epoch_s").over(w2)).alias("g")).where("g > 900").count() == 0


def test_short_threshold_uses_one_second_slices(spark):
    rows = [("a", 0, "/1"), ("a", 20, "/2"), ("a", 30, "/3"), ("a", 75, "/4")]
    out = _ids(sessionize.sessionize(_hits(spark, rows), "ip", gap_seconds=15))
    assert [r[2] for r in out] == [1, 2, 2, 3]


def test_more_threshold_never_more_sessions(spark, small_dir):
    rows = thresholds.session_counts_by_threshold(load_hits(spark, small_dir), "ip", (60, 300, 900, 1800, 3600)).orderBy(
        "threshold_s"
    ).collect()
    counts = [r["sessions"] for r in rows]
    assert counts == sorted(counts, reverse=True)
    for r in rows:
        direct = summarize.session_summaries(load_hits(spark, small_dir), "ip", gap_seconds=r["threshold_s"])
        assert direct.count() == r["sessions"]
        assert direct.agg(F.avg("duration")).first()[0] == pytest.approx(r["avg_duration"])


def _plain_gaps(rows):
    """Brute-force gaps: sort each key's whole seconds, NULL first, and subtract neighbours."""
    out = []
    keys = sorted({k for k, _, _ in rows})
    for key in keys:
        seconds = [s for k, s, _ in rows if k == key]
        epoch = BASE.replace(tzinfo=dt.timezone.utc).timestamp()
        timed = sorted(int(epoch + s) for s in seconds if s is not None)
        out += [(key, None, None)] * sum(1 for s in seconds if s is None)
        previous = None
        for t in timed:
            out.append((key, t, None if previous is None else t - previous))
            previous = t
    return sorted(out, key=repr)


def test_gaps_across_empty_hours_repeats_and_null_times(spark):
    day = 86400
    rows = [
        ("a", 10.0, "/1"),
        ("a", 10.2, "/1"),  # same second: one gap, then 0
        ("a", 3 * 3600 + 5.0, "/2"),  # two empty hours before it
        ("a", 3 * 3600 + 50.0, "/3"),
        ("a", 2 * day + 1.0, "/4"),  # days later
        ("b", None, "/n"),
        ("b", None, "/n"),
        ("b", 7200.0, "/b"),  # first timed hit after NULL-time hits
        ("b", 7300.0, "/b2"),
        ("c", 3599.0, "/c"),
        ("c", 3600.0, "/c2"),  # crosses an hour edge by one second
    ]
    got = sessionize.hit_gaps(_hits(spark, rows), "ip")
    found = sorted(((r["ip"], r["epoch_s"], r["time_difference"]) for r in got.collect()), key=repr)
    assert found == _plain_gaps(rows)
