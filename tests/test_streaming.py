"""Streamed sessions equal batch sessions, across late rows, repeats and a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from sessionlens.operators import prepare, summarize
from sessionlens.schema import ACCESS_LOG_SCHEMA
from sessionlens.sources.tables import new_run_folder
from sessionlens.streaming import sessions as streaming

BASE = dt.datetime(2026, 5, 4, 0, 0, 0)


def _row(ip: str, seconds: float, url: str, agent: str = "agent"):
    ts = BASE + dt.timedelta(seconds=seconds)
    return (ts, "lb", f"{ip}:1000", "10.9.9.9:80", 0.25, 0.5, 0.25, 200, 200, 10, 20, f"GET {url} HTTP/1.1", agent, "-", "-")


# Made-up deliveries: later files hold late rows that extend, bridge and precede earlier sessions.
DELIVERIES = [
    [_row("a", 0, "/1"), _row("a", 500, "/2"), _row("b", 100, "/x"), _row("a", 3000, "/3")],
    [_row("a", 1400, "/4"), _row("b", 100, "/x"), _row("c", 50, "/c")],  # bridges a's sessions; repeat of b
    [_row("a", 2100, "/5"), _row("b", -5000, "/early"), _row("c", 951, "/c2")],  # a merges into one; c splits
    [_row("d", 10, "/d", agent="other"), _row("d", 20, "/d")],
]


def _deliver(spark, folder: str, files) -> None:
    for rows in files:
        spark.createDataFrame(rows, ACCESS_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _batch_sessions_of(spark, rows, key: str):
    hits = prepare.prepare_hits(spark.createDataFrame(rows, ACCESS_LOG_SCHEMA))
    return summarize.session_summaries(hits, key)


def _batch_sessions(spark, key: str):
    return _batch_sessions_of(spark, [r for d in DELIVERIES for r in d], key)


def _run(spark, state, source):
    state.start(streaming.read_log_stream(spark, source, max_files_per_trigger=1)).awaitTermination()


def test_stream_equals_batch_after_a_restart(spark):
    root = new_run_folder(spark, "test-stream")
    source = f"{root}/incoming"
    state = streaming.SessionStream(f"{root}/state", key="ip", keep_urls=True)
    _deliver(spark, source, DELIVERIES[:2])
    _run(spark, state, source)
    _deliver(spark, source, DELIVERIES[2:])
    _run(spark, streaming.SessionStream(f"{root}/state", key="ip", keep_urls=True), source)

    expected = _batch_sessions(spark, "ip")
    got = state.sessions(spark)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
    a = got.where("ip = 'a'").collect()
    assert len(a) == 1 and a[0]["total_requests"] == 5

    hits = prepare.prepare_hits(spark.createDataFrame([r for d in DELIVERIES for r in d], ACCESS_LOG_SCHEMA))
    expected_urls = summarize.session_urls(hits, "ip")
    assert sorted(map(repr, state.urls(spark).collect())) == sorted(map(repr, expected_urls.collect()))
    expected_counts = summarize.unique_url_counts(expected_urls, "ip")
    assert sorted(map(repr, state.unique_url_counts(spark).collect())) == sorted(map(repr, expected_counts.collect()))


def test_a_stream_reads_only_the_columns_of_sessions(spark):
    root = new_run_folder(spark, "test-stream")
    _deliver(spark, f"{root}/incoming", DELIVERIES[:1])
    query = streaming.SessionStream(f"{root}/state").start(streaming.read_log_stream(spark, f"{root}/incoming"))
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "user_agent" in plan and "ssl_cipher" not in plan


def test_files_written_long_before_the_newest_one_are_read(spark, tmp_path):
    state = streaming.SessionStream(f"{tmp_path}/state")
    for days_ago, rows in ((0, DELIVERIES[0]), (30, DELIVERIES[1])):
        before = set(tmp_path.glob("incoming/*.parquet"))
        _deliver(spark, f"{tmp_path}/incoming", [rows])
        for file in set(tmp_path.glob("incoming/*.parquet")) - before:
            written = file.stat().st_mtime - days_ago * 86400
            os.utime(file, (written, written))
        _run(spark, state, f"{tmp_path}/incoming")
    expected = _batch_sessions_of(spark, DELIVERIES[0] + DELIVERIES[1], "ip")
    assert sorted(map(repr, state.sessions(spark).collect())) == sorted(map(repr, expected.collect()))


def test_a_stream_with_a_new_checkpoint_is_refused(spark):
    root = new_run_folder(spark, "test-stream")
    source = f"{root}/incoming"
    _deliver(spark, source, DELIVERIES[:1])
    _run(spark, streaming.SessionStream(f"{root}/state"), source)
    state = streaming.SessionStream(f"{root}/state")
    stream = streaming.read_log_stream(spark, source)
    other = stream.writeStream.foreachBatch(state.process).option("checkpointLocation", f"{root}/other-checkpoint")
    with pytest.raises(StreamingQueryException, match="checkpoint is gone or different"):
        other.trigger(availableNow=True).start().awaitTermination()


def test_only_hours_near_the_new_hits_are_read():
    stored = [streaming.StoredHour(h, "sessions", f"v=0/{h}", h * 3600 + 1000) for h in range(10)]
    stored.append(streaming.StoredHour(20, "sessions", "v=0/20", 12 * 3600))  # made-up session of nine hours
    assert [e.end_hour for e in streaming.near_hits(stored, [2])] == [1, 2]
    assert [e.end_hour for e in streaming.near_hits(stored, [15])] == [20]
    assert [e.end_hour for e in streaming.near_hits(stored, [0, 9])] == [0, 8, 9]
    assert not streaming.near_hits(stored, [-2, 30])


def test_replayed_batch_is_not_counted_twice(spark):
    root = new_run_folder(spark, "test-stream")
    source = f"{root}/incoming"
    _deliver(spark, source, DELIVERIES)
    state = streaming.SessionStream(f"{root}/state", key="id")
    batch = spark.read.schema(ACCESS_LOG_SCHEMA).parquet(source)
    state.process(batch, 0)
    state.process(batch, 0)
    expected = _batch_sessions(spark, "id")
    assert sorted(map(repr, state.sessions(spark).collect())) == sorted(map(repr, expected.collect()))


def test_invalid_count_stream_resumes(spark):
    root = new_run_folder(spark, "test-stream")
    source = f"{root}/incoming"
    unserved = _row("z", 5, "/z")[:3] + ("-", -1.0, -1.0, -1.0) + _row("z", 5, "/z")[7:]
    _deliver(spark, source, [[unserved, _row("y", 1, "/y")]])
    counter = streaming.InvalidCountStream(f"{root}/state")
    counter.start(streaming.read_log_stream(spark, source, 1)).awaitTermination()
    _deliver(spark, source, [[unserved, unserved]])
    streaming.InvalidCountStream(f"{root}/state").start(streaming.read_log_stream(spark, source, 1)).awaitTermination()
    assert counter.count(spark).first()["invalid_count"] == 3


def _version_of(folder: str) -> str:
    return next(part for part in folder.split("/") if part.startswith("v="))


def test_a_batch_rewrites_only_the_hours_it_changes(spark):
    root = new_run_folder(spark, "test-stream")
    state = streaming.SessionStream(f"{root}/state", key="ip", keep_urls=True)
    # Made-up hits: one session per hour for six hours, then a hit that extends the last one,
    # a late hit that starts a session of its own, and three late hits that bridge two sessions.
    hourly = [_row("a", h * 3600, f"/h{h}") for h in range(6)] + [_row("q", 30, "/q")]
    bridge = [_row("a", 3 * 3600 + 900 * k, f"/b{k}") for k in (1, 2, 3)]
    batches = [hourly, [_row("a", 5 * 3600 + 100, "/more")], [_row("a", 2 * 3600 + 1000, "/late")], bridge]
    base_hour = int(BASE.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
    owners_after = []
    for batch_id, rows in enumerate(batches):
        state.process(spark.createDataFrame(rows, ACCESS_LOG_SCHEMA), batch_id)
        state.process(spark.createDataFrame(rows, ACCESS_LOG_SCHEMA), batch_id)  # a replay changes nothing
        owners_after.append({(e.end_hour - base_hour, e.table): _version_of(e.path) for e in state.manifest(spark)})

    after_late = owners_after[2]
    assert [after_late[(h, "sessions")] for h in range(6)] == ["v=0", "v=0", "v=2", "v=0", "v=0", "v=1"]
    assert [after_late[(h, "urls")] for h in range(6)] == ["v=0", "v=0", "v=2", "v=0", "v=0", "v=1"]
    # The bridged session ends in hour 4, so hour 3 loses its only session and its folder.
    final = owners_after[3]
    assert (3, "sessions") not in final and (3, "urls") not in final
    assert [final[(h, "sessions")] for h in (0, 1, 2, 4, 5)] == ["v=0", "v=0", "v=2", "v=3", "v=1"]

    rows = [r for b in batches for r in b]
    expected = _batch_sessions_of(spark, rows, "ip")
    assert sorted(map(repr, state.sessions(spark).collect())) == sorted(map(repr, expected.collect()))
    hits = prepare.prepare_hits(spark.createDataFrame(rows, ACCESS_LOG_SCHEMA))
    expected_urls = summarize.session_urls(hits, "ip")
    assert sorted(map(repr, state.urls(spark).collect())) == sorted(map(repr, expected_urls.collect()))
    a = state.sessions(spark).where("ip = 'a'").orderBy("session_id").collect()
    assert [r["total_requests"] for r in a] == [1, 1, 1, 1, 5, 2]


def test_a_batch_without_timed_hits_keeps_the_state(spark):
    root = new_run_folder(spark, "test-stream")
    state = streaming.SessionStream(f"{root}/state", key="ip")
    state.process(spark.createDataFrame(DELIVERIES[0], ACCESS_LOG_SCHEMA), 0)
    untimed = (None,) + DELIVERIES[0][0][1:]
    state.process(spark.createDataFrame([untimed], ACCESS_LOG_SCHEMA), 1)
    assert state.manifest(spark, before=1) == state.manifest(spark)
    expected = _batch_sessions_of(spark, DELIVERIES[0], "ip")
    assert sorted(map(repr, state.sessions(spark).collect())) == sorted(map(repr, expected.collect()))
