"""The nine session reports of each UTC day, every day as its own run.

Each report is a folder of header CSV files partitioned by ``day``.  All days
are made in one pass; sessions break at midnight because the day is part of
every key.  Rerunning given days replaces exactly their partitions in all nine
reports, also when a day has no hits left: its files then hold the header alone.
"""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens import functions as SF
from sessionlens.operators import engagement, summarize
from sessionlens.plans.daily import on_days
from sessionlens.plans.reports import IP_REPORTS, TOP_IPS, VISITOR_REPORTS
from sessionlens.schema import DEFAULT_GAP_SECONDS
from sessionlens.sources.reports import CSV_OPTIONS, read_report
from sessionlens.sources.tables import stored


def _ranked(sessions: DataFrame, key: str, by: str, limit: int | None = None) -> DataFrame:
    """Keys of each day by their longest or mean session; with ``limit``, the best of each day."""
    name = engagement.MEASURE_NAMES[by]
    measured = sessions.groupBy("day", key).agg(getattr(F, by)("duration").alias(name))
    order = [F.col(name).desc_nulls_last(), F.col(key)]
    if limit is not None:
        # Each task keeps its own best rows before the shuffle.
        measured = measured.withColumn("_rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
        measured = measured.where(F.col("_rank") <= limit).drop("_rank")
    return measured.orderBy("day", *order)


def _reports(
    hits: DataFrame, fragments: DataFrame, sessions: DataFrame, key: str, gap_seconds: int
) -> dict[str, DataFrame]:
    keys = ["day", key]
    urls = summarize.session_urls(hits, keys, gap_seconds, numbered=fragments, in_order=True)
    limit = TOP_IPS if key == "ip" else None
    made = [summarize.order_sessions(sessions, keys)]
    if key == "ip":
        made.append(sessions.groupBy(keys).agg(F.avg("duration").alias("avg_duration")).orderBy(*keys))
    made += [urls, _ranked(sessions, key, "max", limit), _ranked(sessions, key, "avg", limit)]
    return dict(zip(IP_REPORTS if key == "ip" else VISITOR_REPORTS, made))


def _write_days(report: DataFrame, root: str, name: str, days: Sequence[dt.date] | None) -> DataFrame:
    """Write one report, or the given days of it, and return its rows per day as written."""
    if days is None:
        report.write.partitionBy("day").options(**CSV_OPTIONS).csv(f"{root}/{name}")
    for day in days or ():
        one = report.where(F.col("day") == F.lit(day)).drop("day")
        one.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{root}/{name}/day={day.isoformat()}")
    written = read_report(report.sparkSession, f"{root}/{name}", report.schema)
    if days is not None:
        written = written.where(F.col("day").isin(list(days)))
    return written.groupBy("day").agg(F.count(F.lit(1)).alias("row_count")).select("day", F.lit(name).alias("report"), "row_count")


def write_report_days(
    hits: DataFrame, root: str, days: Sequence[dt.date] | None = None, gap_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Write the nine reports under ``root`` and return ``day, report, row_count`` for the days written.

    Without ``days`` the reports must not exist yet and hold every day that has
    hits.  With ``days`` those days are replaced, one write for each day and
    report, which suits reruns of a few days.
    """
    if days is not None:
        hits = hits.where(on_days(F.col("request_timestamp"), days))
    timed = hits.where(F.col("request_timestamp").isNotNull()).withColumn("day", SF.utc_day("epoch_s"))
    columns = ["day", "ip", "id", "url", "request_timestamp", "epoch_s", "processing_time", "bytes_exchanged"]
    timed = stored(timed.select(*columns), "day-hits")
    counts = []
    for key in ("ip", "id"):
        # Kept as they are laid out, by day and key, so the reports need no shuffle to sum them up.
        fragments = summarize.session_fragments(timed, ["day", key], gap_seconds).persist(StorageLevel.MEMORY_AND_DISK)
        sessions = summarize.summaries_from_fragments(fragments, ["day", key]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, report in _reports(timed, fragments, sessions, key, gap_seconds).items():
                counts.append(_write_days(report, root, name, days))
        finally:
            sessions.unpersist()
            fragments.unpersist()
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
