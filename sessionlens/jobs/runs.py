"""Jobs that run whole report passes, publish SQL tables, and run day by day or incrementally.

These jobs write: reports, day partitions, session tables and open state go
to a new folder under the session's shared checkpoint folder.  What they
return is read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.jobs.hits import load_hits, with_hits
from sessionlens.operators import profile
from sessionlens.plans import daily, daily_reports, incremental, ingest, reports, views
from sessionlens.sources.tables import new_run_folder, read_access_log, read_table


def _report_job(spark: SparkSession, data_dir: str, keys: tuple[str, ...], names: tuple[str, ...]) -> DataFrame:
    root = new_run_folder(spark, "reports")
    run = reports.run_reports(read_access_log(spark, data_dir), root, keys=keys)
    return reports.report_row_counts(spark, run, names)


def session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine session reports for both visitor keys; one row per report with its row count."""
    return _report_job(spark, data_dir, ("ip", "id"), reports.IP_REPORTS + reports.VISITOR_REPORTS)


def ip_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five IP reports; one row per report with its row count."""
    return _report_job(spark, data_dir, ("ip",), reports.IP_REPORTS)


def visitor_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four fingerprint reports; one row per report with its row count."""
    return _report_job(spark, data_dir, ("id",), reports.VISITOR_REPORTS)


def session_report_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine session reports for each UTC day, every day as its own run; each report's rows per day."""
    return daily_reports.write_report_days(load_hits(spark, data_dir), new_run_folder(spark, "day-reports"))


def log_text_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw log lines to the nine session reports: ingest, quarantine, report, and return the run's figures.

    The figures are the rows of each report, the lines read and quarantined,
    the invalid records, the distinct visitors of both keys and their overall
    mean durations.  They are written as the table ``run_figures`` beside the reports.
    """
    root = new_run_folder(spark, "log-to-reports")
    lines = read_table(spark, data_dir, "log_lines")
    taken = ingest.ingest_lines(spark, lines, f"{root}/_access_log", f"{root}/_quarantine")
    raw = ingest.read_ingested(spark, taken.table_path)
    run = reports.run_reports(raw, root)
    rows = reports.report_row_counts(spark, run, reports.IP_REPORTS + reports.VISITOR_REPORTS).collect()
    figures = {r["report"]: r["row_count"] for r in rows} | run.figures
    figures |= {"lines_read": taken.rows_read, "lines_quarantined": taken.rows_quarantined}
    figures["invalid_records"] = profile.invalid_record_count(raw).first()["invalid_count"]
    reports.figure_table(spark, figures).write.parquet(f"{root}/run_figures")
    return spark.read.parquet(f"{root}/run_figures")


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw log, hits and sessions of both keys as SQL views; one row per view with its row count."""
    views.publish(read_access_log(spark, data_dir))
    return views.view_row_counts(spark)


DAILY_SESSIONS_BY_IP_SQL = with_hits(
    """
, dated AS (
  SELECT *, CAST(timezone('UTC', request_timestamp) AS DATE) AS day
  FROM hits WHERE request_timestamp IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN epoch_s - lag(epoch_s) OVER (PARTITION BY day, ip ORDER BY epoch_s) <= 900
    THEN 0 ELSE 1 END AS new_session FROM dated),
numbered AS (
  SELECT *, CAST(sum(new_session) OVER (PARTITION BY day, ip ORDER BY epoch_s
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_id FROM flagged)
SELECT ip, session_id, count(url) AS total_requests,
  min(request_timestamp) AS start_time, max(request_timestamp) AS end_time,
  max(epoch_s) - min(epoch_s) AS duration, sum(processing_time) AS processing_time,
  CAST(sum(bytes_exchanged) AS BIGINT) AS bytes_exchanged, day
FROM numbered GROUP BY day, ip, session_id
"""
)


def daily_sessions_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """IP sessions with every UTC day run on its own, written partitioned by day and read back."""
    sessions = daily.daily_session_summaries(load_hits(spark, data_dir))
    path = f"{new_run_folder(spark, 'daily')}/sessions"
    daily.write_days(load_hits(spark, data_dir), path)
    return daily.read_days(spark, path, sessions.schema)


OPEN_SESSION_CONTINUATION_SQL = with_hits(
    """
, firsts AS (SELECT ip, min(request_timestamp) AS first_hit FROM hits
  WHERE request_timestamp IS NOT NULL GROUP BY ip)
SELECT o.ip, o.session_id, f.first_hit,
  coalesce(f.first_hit IS NOT NULL AND
    epoch_us(f.first_hit) // 1000000 - epoch_us(o.last_time) // 1000000 <= 900, false) AS continued
FROM open_sessions o LEFT JOIN firsts f USING (ip)
"""
)


def open_session_continuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session carried from the previous run, whether the new hits continue it."""
    open_sessions = read_table(spark, data_dir, "open_sessions")
    return incremental.continuation(open_sessions, load_hits(spark, data_dir))


INCREMENTAL_SESSIONS_BY_IP_SQL = with_hits(
    """
, timed AS (SELECT * FROM hits WHERE request_timestamp IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN epoch_s - lag(epoch_s) OVER (PARTITION BY ip ORDER BY epoch_s) <= 900
    THEN 0 ELSE 1 END AS new_session FROM timed),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY ip ORDER BY epoch_s
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM flagged),
new AS (
  SELECT ip, k, count(url) AS total_requests, min(request_timestamp) AS start_time,
    max(request_timestamp) AS end_time, sum(processing_time) AS processing_time,
    sum(bytes_exchanged) AS bytes_exchanged
  FROM numbered GROUP BY ip, k),
settled AS (
  SELECT n.*, o.session_id AS c_id, coalesce(epoch_us(n.start_time) // 1000000 - epoch_us(o.last_time) // 1000000 <= 900, false) AS joins
  FROM new n LEFT JOIN open_sessions o USING (ip)),
parts AS (
  SELECT ip, CASE WHEN joins THEN c_id ELSE coalesce(c_id, 0) + k - count(*) FILTER (joins) OVER (PARTITION BY ip) END AS session_id,
    total_requests, start_time, end_time, processing_time, bytes_exchanged FROM settled
  UNION ALL
  SELECT ip, session_id, total_requests, start_time, last_time, processing_time, bytes_exchanged
  FROM open_sessions WHERE ip IN (SELECT ip FROM settled WHERE joins))
SELECT ip, CAST(session_id AS BIGINT) AS session_id, CAST(sum(total_requests) AS BIGINT) AS total_requests,
  min(start_time) AS start_time, max(end_time) AS end_time,
  epoch_us(max(end_time)) // 1000000 - epoch_us(min(start_time)) // 1000000 AS duration,
  sum(processing_time) AS processing_time, CAST(sum(bytes_exchanged) AS BIGINT) AS bytes_exchanged
FROM parts GROUP BY ip, session_id
"""
)


def incremental_sessions_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue the carried IP sessions with the new hits; the changed and new session summaries.

    The run upserts them into a session table and writes the next open state
    beside it; the result is the changed rows as written.
    """
    open_sessions = read_table(spark, data_dir, "open_sessions")
    result = incremental.run_increment(spark, open_sessions, load_hits(spark, data_dir), new_run_folder(spark, "increment"))
    return spark.read.parquet(result.changes_path)
