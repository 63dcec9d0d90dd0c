"""Jobs that profile the raw access log before any cleaning.

They answer the first questions about a new batch of logs: which balancers
wrote it, what time it spans, how many records were not served, and how many
requests are placeholders or backend 404s.  Each is a filter or a one-pass
aggregate; one-row results use partial aggregation in every task, so only a
handful of rows are shuffled whatever the log size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import profile
from sessionlens.sources.tables import read_access_log

DISTINCT_BALANCERS_SQL = "SELECT DISTINCT elb FROM access_log"


def distinct_balancers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load balancers that appear in the raw log."""
    return profile.distinct_balancers(read_access_log(spark, data_dir))


LOG_TIME_RANGE_SQL = "SELECT min(request_timestamp) AS first_time, max(request_timestamp) AS last_time FROM access_log"


def log_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest request time of the raw log."""
    return profile.log_time_range(read_access_log(spark, data_dir))


INVALID_RECORD_COUNT_SQL = """
SELECT count(*) FILTER (WHERE backend = '-' OR request_processing_time = -1
  OR backend_processing_time = -1 OR response_processing_time = -1) AS invalid_count
FROM access_log
"""


def invalid_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records not served by a backend or carrying a -1 latency."""
    return profile.invalid_record_count(read_access_log(spark, data_dir))


BACKEND_404_STATUS_SQL = "SELECT elb_status_code FROM access_log WHERE backend_status_code = 404"


def backend_404_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balancer status codes of requests whose backend answered 404."""
    return profile.backend_status(read_access_log(spark, data_dir), 404)


PLACEHOLDER_REQUESTS_SQL = "SELECT * FROM access_log WHERE request = '---'"


def placeholder_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose request line is the placeholder '---'."""
    return profile.placeholder_requests(read_access_log(spark, data_dir))


LOG_PROFILE_SQL = """
SELECT count(DISTINCT elb) AS balancer_count,
  min(request_timestamp) AS first_time,
  max(request_timestamp) AS last_time,
  count(*) AS row_count,
  count(*) FILTER (WHERE backend = '-' OR request_processing_time = -1
    OR backend_processing_time = -1 OR response_processing_time = -1) AS invalid_count,
  count(*) FILTER (WHERE backend_status_code = 404) AS backend_404_count,
  count(*) FILTER (WHERE request = '---') AS placeholder_count
FROM access_log
"""


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile: balancers, time span, rows, invalid, backend-404 and placeholder counts."""
    return profile.log_profile(read_access_log(spark, data_dir))
