"""Latency periods against every way to cut a series, page importance against solved equations, and the load forecast."""

from __future__ import annotations

import datetime as dt
import os
from itertools import combinations

import numpy as np
import pytest

from sessionlens.jobs import traffic as jobs
from sessionlens.operators import series, traffic
from tests.compare import duckdb_rows

HOURLY_MEDIANS_SQL = """
SELECT elb, epoch_us(request_timestamp) // 3600000000 AS h,
  median(request_processing_time + backend_processing_time + response_processing_time) AS latency
FROM access_log
WHERE request_timestamp IS NOT NULL AND backend IS DISTINCT FROM '-' AND request_processing_time <> -1
  AND backend_processing_time <> -1 AND response_processing_time <> -1
GROUP BY ALL ORDER BY ALL
"""


def _best_cuts(y):
    """Cheapest cuts of a short series, out of all."""
    n = len(y)
    price = 3 * np.mean(np.diff(y) ** 2) / 2 * np.log(n) if n > 1 else 0
    cost = lambda starts: sum(((y[a:b] - y[a:b].mean()) ** 2).sum() + price for a, b in zip(starts, [*starts[1:], n]))
    every = [[0, *cuts] for k in range(n) for cuts in combinations(range(1, n), k)]
    return min(every, key=lambda starts: (round(cost(starts), 9), len(starts), starts))


def test_periods_are_the_cheapest_of_all():
    rng = np.random.default_rng(5)
    for n in [1, 2, 3, *rng.integers(4, 11, 60)]:
        y = rng.integers(0, 4, n) + np.repeat([0, rng.integers(0, 20)], [n // 2, n - n // 2]).astype(float)
        assert series.steady_periods(y) == _best_cuts(y)
    assert series.steady_periods(np.full(50, 0.1)) == [0]


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_latency_periods_of_the_samples(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    hours = {}
    for elb, h, latency in duckdb_rows(data_dir, HOURLY_MEDIANS_SQL)[1]:
        hours.setdefault(elb, []).append((h, latency))
    expected = []
    for elb, rows in hours.items():
        h, y = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        starts, last = series.steady_periods(y), None
        for a, b in zip(starts, [*starts[1:], len(y)]):
            mean = y[a:b].mean()
            expected.append((elb, h[a], h[b - 1], pytest.approx(mean), last and pytest.approx(mean / last)))
            last = mean
    hour = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
    got = [(r[0], hour(r[1]), hour(r[2]), r[3], r[4]) for r in jobs.latency_shifts(spark, data_dir).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def _solved(steps):
    """Long-run shares of the walk, by linear algebra."""
    urls = sorted({u for step in steps for u in step[:2]})
    n, at = len(urls), {u: i for i, u in enumerate(urls)}
    moves = np.zeros((n, n))
    for a, b, times in steps:
        moves[at[a], at[b]] = times
    out = moves.sum(axis=1, keepdims=True)
    walk = np.where(out > 0, 0.85 * moves / np.maximum(out, 1) + 0.15 / n, 1 / n)
    share = np.linalg.solve(np.vstack([(walk.T - np.eye(n))[:-1], np.ones(n)]), np.r_[np.zeros(n - 1), 1])
    return dict(zip(urls, share))


def test_page_importance(spark, tiny_dir):
    # A made-up star (walks between its centre and its points never even out), a chain, and the paths of a sample.
    star = [(a, b, 1) for i in range(9) for a, b in (("hub", f"p{i}"), (f"p{i}", "hub"))]
    chain = [("a", "b", 3), ("b", "c", 1), ("a", "c", 1)]
    sample = [tuple(r)[:3] for r in jobs.page_transitions(spark, tiny_dir).collect()]
    for steps in (star, chain, sample):
        found = traffic.page_importance(spark.createDataFrame(steps, "from_url string, to_url string, transitions long"))
        assert {r["url"]: r["importance"] for r in found.collect()} == pytest.approx(_solved(steps), rel=0.01)
    none = spark.createDataFrame([], "from_url string, to_url string, transitions long")
    assert traffic.page_importance(none).count() == 0


def test_load_forecast(spark, small_dir, tmp_path):
    rows = jobs.load_forecast(spark, small_dir).orderBy("minute").collect()
    log = spark.read.parquet(os.path.join(small_dir, "access_log.parquet")).where("request_timestamp IS NOT NULL")
    first, last = log.selectExpr("min(date_trunc('minute', request_timestamp))", "max(date_trunc('minute', request_timestamp))").first()
    assert rows[0]["minute"] == first + dt.timedelta(days=1) and rows[-1]["minute"] == last
    assert len(rows) == (last - first) // dt.timedelta(minutes=1) + 1 - 1440
    assert sum(r["requests"] for r in rows) == log.where(log.request_timestamp >= rows[0]["minute"]).count()
    real, expected = (np.array([r[name] for r in rows], float) for name in ("requests", "forecast"))
    assert expected.min() >= 0 and np.mean((expected - real)[1:] ** 2) < 0.8 * np.mean(np.diff(real) ** 2)
    # What happens from a minute on changes no forecast up to that minute.
    cut = rows[500]["minute"]
    later = log.where(log.request_timestamp >= cut).limit(1)
    log.where(log.request_timestamp < cut).unionByName(later).write.parquet(f"{tmp_path}/access_log.parquet")
    before = {r["minute"]: r["forecast"] for r in jobs.load_forecast(spark, str(tmp_path)).collect() if r["minute"] <= cut}
    assert before == pytest.approx({r["minute"]: r["forecast"] for r in rows[:501]})
    log.where(log.request_timestamp < rows[0]["minute"]).write.parquet(f"{tmp_path}/day/access_log.parquet")
    assert jobs.load_forecast(spark, f"{tmp_path}/day").count() == 0
