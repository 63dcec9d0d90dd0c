"""Sensitivity of sessions to the inactivity threshold.

Sessions of one key under threshold ``T`` are cut exactly at the gaps larger
than ``T`` between consecutive seconds of that key.  Two facts follow, and
they let every threshold be answered from one table of gaps, with no window
run per threshold:

* the key's timed sessions number ``1 + #(gaps > T)``;
* their durations add up to the key's span (last minus first second) minus
  the gaps larger than ``T``, and the span is the sum of all its gaps.

So the answer needs, per threshold, only the count and the sum of the gaps
larger than it.  Gaps inside an hour bucket come from a window over the
bucket; the gap across a bucket edge comes from a window over the key's
bucket summaries, which are few.  One global aggregation then gives every
threshold at once: no window runs per threshold and no table is joined back
to itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.operators.sessionize import _NULL_SLOT, DEFAULT_BUCKET_SECONDS, _bucket, _keys

# Thresholds compared by the default report, in seconds.
DEFAULT_THRESHOLDS = (300, 900, 1800, 3600)


def session_counts_by_threshold(
    hits: DataFrame,
    key: str | Sequence[str] = "ip",
    thresholds: Sequence[int] = DEFAULT_THRESHOLDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One row per threshold: ``threshold_s``, ``sessions`` and ``avg_duration``.

    ``sessions`` counts every session, the NULL-time one of a key included;
    ``avg_duration`` is the mean duration of the timed sessions (NULL when
    there are none), as the session summaries would give at that threshold.
    """
    keys = _keys(key)
    seconds = hits.groupBy(*keys, "epoch_s").agg(F.count(F.lit(1)).alias("n_hits"))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy("epoch_s")
    s = seconds.withColumn("_bucket", _bucket(F.col("epoch_s"), bucket_seconds))
    s = s.withColumn("_gap", F.col("epoch_s") - F.lag("epoch_s").over(in_bucket))

    inner = [F.min("epoch_s").alias("_lo"), F.max("epoch_s").alias("_hi"), F.sum("_gap").alias("_gaps")]
    for i, t in enumerate(thresholds):
        inner.append(F.count_if(F.col("_gap") > F.lit(t)).alias(f"_n{i}"))
        inner.append(F.sum(F.when(F.col("_gap") > F.lit(t), F.col("_gap"))).alias(f"_s{i}"))
    buckets = s.groupBy(*keys, "_bucket").agg(*inner)
    by_key = Window.partitionBy(*keys).orderBy("_bucket")
    buckets = buckets.withColumn("_edge", F.col("_lo") - F.lag("_hi").over(by_key))

    untimed = F.col("_bucket") == F.lit(_NULL_SLOT)
    aggs = [
        F.count_if(~untimed & F.col("_edge").isNull()).alias("timed_keys"),
        F.count_if(untimed).alias("untimed_keys"),
        (F.coalesce(F.sum("_gaps"), F.lit(0)) + F.coalesce(F.sum("_edge"), F.lit(0))).alias("span"),
    ]
    for i, t in enumerate(thresholds):
        edge_cut = F.col("_edge") > F.lit(t)
        aggs.append((F.coalesce(F.sum(f"_n{i}"), F.lit(0)) + F.count_if(edge_cut)).alias(f"cuts_{i}"))
        aggs.append(
            (
                F.coalesce(F.sum(f"_s{i}"), F.lit(0))
                + F.coalesce(F.sum(F.when(edge_cut, F.col("_edge"))), F.lit(0))
            ).alias(f"cut_{i}")
        )
    totals = buckets.agg(*aggs)

    per_threshold = []
    for i, t in enumerate(thresholds):
        timed_sessions = F.col("timed_keys") + F.col(f"cuts_{i}")
        per_threshold.append(
            F.struct(
                F.lit(int(t)).cast("bigint").alias("threshold_s"),
                (timed_sessions + F.col("untimed_keys")).cast("bigint").alias("sessions"),
                F.when(
                    timed_sessions > 0,
                    (F.col("span") - F.col(f"cut_{i}")).cast("double") / timed_sessions.cast("double"),
                ).alias("avg_duration"),
            )
        )
    return totals.select(F.inline(F.array(*per_threshold)))
