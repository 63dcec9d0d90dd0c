"""The full session report run: both visitor keys, nine CSV reports.

One run cleans the log once, then makes two passes over the same hits, one
keyed by client IP and one by fingerprint.  Each pass builds its session
summaries once and derives the mean, URL and ranking reports from them.

Work sharing: the cleaned hits are cut to the seven columns the passes use
and written once as a Parquet table, ``_cleaned_hits`` inside the run's
output folder, so the log is scanned and parsed once for both passes and a
lost executor costs no rescan of the log.  The table is as large as the
cleaned log, so it goes to the output folder (shared storage) rather than to
executor memory or local disks.  Each pass persists its numbered session
fragments, from which both the summaries and the URL lists come, and its
summaries, which four reports reuse; both are a few rows per key and hour
at most, far fewer than the hits, and are released when the pass ends.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionlens.operators import engagement, prepare, profile, summarize
from sessionlens.schema import DEFAULT_GAP_SECONDS
from sessionlens.sources.reports import read_report, write_report

# Report folder names of the IP pass, in the order they are written.
IP_REPORTS = (
    "sessonizedLogs",
    "avgSessionTimePerIp",
    "uniqueURLPerSession",
    "topEngagedUsersByDuration",
    "topEngagedUsersByAvgDuration",
)

# Report folder names of the fingerprint pass, in the order they are written.
VISITOR_REPORTS = (
    "sessonizedLogsById",
    "uniqueURLPerSessionById",
    "topEngagedUsersByDurationById",
    "topEngagedUsersByAvgDurationById",
)

# Number of IPs in each IP ranking report.
TOP_IPS = 100

# Folder, inside a run's output folder, of the numbers of distinct visitors and the overall mean durations.
FIGURES = "figures"

# Folder, inside a run's output folder, of the cleaned hits both passes read.
CLEANED_HITS = "_cleaned_hits"

# Columns of the hits that the passes read.
_PASS_COLUMNS = ["ip", "id", "url", "request_timestamp", "epoch_s", "processing_time", "bytes_exchanged"]


@dataclass
class ReportRun:
    """What a report run wrote and the figures it reports alongside."""

    root: str
    paths: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, StructType] = field(default_factory=dict)
    figures: dict[str, float | int | None] = field(default_factory=dict)


def shared_hits(raw: DataFrame) -> DataFrame:
    """Cleaned hits cut to the columns both passes need."""
    return prepare.prepare_hits(raw).select(*_PASS_COLUMNS)


def stage_hits(raw: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write the cleaned hits of ``raw`` as a Parquet table at ``path`` and read it back."""
    shared_hits(raw).write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return raw.sparkSession.read.parquet(path)


def ip_reports(
    sessions: DataFrame, hits: DataFrame, numbered: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS
) -> dict[str, DataFrame]:
    """The five IP reports from IP session summaries, their fragments and the hits."""
    urls = summarize.session_urls(hits, "ip", gap_seconds, numbered=numbered)
    return {
        "sessonizedLogs": summarize.order_sessions(sessions, "ip"),
        "avgSessionTimePerIp": engagement.average_duration_per_key(sessions, "ip"),
        "uniqueURLPerSession": urls,
        "topEngagedUsersByDuration": engagement.most_engaged(sessions, "ip", by="max", limit=TOP_IPS),
        "topEngagedUsersByAvgDuration": engagement.most_engaged(sessions, "ip", by="avg", limit=TOP_IPS),
    }


def visitor_reports(
    sessions: DataFrame, hits: DataFrame, numbered: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS
) -> dict[str, DataFrame]:
    """The four fingerprint reports from fingerprint session summaries, their fragments and the hits."""
    urls = summarize.session_urls(hits, "id", gap_seconds, numbered=numbered, in_order=True)
    return {
        "sessonizedLogsById": summarize.order_sessions(sessions, "id"),
        "uniqueURLPerSessionById": urls,
        "topEngagedUsersByDurationById": engagement.most_engaged(sessions, "id", by="max"),
        "topEngagedUsersByAvgDurationById": engagement.most_engaged(sessions, "id", by="avg"),
    }


def _one_value(df: DataFrame):
    return df.first()[0]


def run_pass(
    hits: DataFrame,
    key: str,
    out_root: str,
    run: ReportRun,
    overwrite: bool = False,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
) -> None:
    """Write the reports of one key under ``out_root`` and record its figures."""
    numbered = summarize.session_fragments(hits, key, gap_seconds).persist(StorageLevel.MEMORY_AND_DISK)
    sessions = summarize.summaries_from_fragments(numbered, key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        build = ip_reports if key == "ip" else visitor_reports
        built = build(sessions, hits, numbered, gap_seconds)
        for name, df in built.items():
            path = f"{out_root}/{name}"
            write_report(df, path, overwrite=overwrite)
            run.paths[name] = path
            run.schemas[name] = df.schema
        label = "ips" if key == "ip" else "visitors"
        # Every hit lies in exactly one session, so the sessions hold every key once or more.
        run.figures[f"distinct_{label}"] = _one_value(profile.distinct_count(sessions.select(key), key, "n"))
        run.figures[f"overall_duration_by_{'ip' if key == 'ip' else 'visitor'}"] = _one_value(
            engagement.overall_average_duration(sessions)
        )
    finally:
        sessions.unpersist()
        numbered.unpersist()


def run_reports(
    raw: DataFrame,
    out_root: str,
    keys: tuple[str, ...] = ("ip", "id"),
    overwrite: bool = False,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
) -> ReportRun:
    """Clean ``raw`` once and write the reports of each key in ``keys`` under ``out_root``.

    Fails on an existing report folder unless ``overwrite`` is true.  The
    cleaned hits stay in ``out_root/_cleaned_hits`` after the run, and
    ``out_root/figures`` holds the run's figures, one row each.
    """
    run = ReportRun(root=out_root)
    hits = stage_hits(raw, f"{out_root}/{CLEANED_HITS}", overwrite)
    run.paths[CLEANED_HITS] = f"{out_root}/{CLEANED_HITS}"
    for key in keys:
        run_pass(hits, key, out_root, run, overwrite, gap_seconds)
    figures = figure_table(raw.sparkSession, run.figures)
    run.paths[FIGURES], run.schemas[FIGURES] = f"{out_root}/{FIGURES}", figures.schema
    write_report(figures, run.paths[FIGURES], overwrite=overwrite)
    return run


def figure_table(spark: SparkSession, figures: dict[str, float | int | None]) -> DataFrame:
    """``figure, value`` for every figure of a run."""
    rows = [(name, None if value is None else float(value)) for name, value in figures.items()]
    return spark.createDataFrame(rows, "figure string, value double")


def report_row_counts(spark: SparkSession, run: ReportRun, names: tuple[str, ...]) -> DataFrame:
    """One row per report: its folder name and the number of data rows written there."""
    counts = [
        read_report(spark, run.paths[name], run.schemas[name])
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("report"), F.col("row_count").cast("bigint"))
        for name in names
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
