"""Jobs that derive columns of single requests and clean them into hits.

Each column job returns one row per access-log row with its inputs and the
derived value, so a reader can check the rule on real rows.  The cleaning
jobs return whole rows.  None of them shuffles: they are scans with
projections and filters, and the filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens import functions as SF
from sessionlens.operators import prepare, profile
from sessionlens.sources.tables import read_access_log

# Cleaned hits in SQL: served, fingerprinted requests with the six derived
# columns.  Other statements in this package build on it as a CTE named hits.
PREPARED_HITS_SQL = """
SELECT *,
  split_part(client, ':', 1) AS ip,
  md5(split_part(client, ':', 1) || user_agent) AS id,
  string_split(request, ' ')[2] AS url,
  request_processing_time + backend_processing_time + response_processing_time AS processing_time,
  received_bytes + sent_bytes AS bytes_exchanged,
  CAST(floor(epoch_us(request_timestamp) / 1000000) AS BIGINT) AS epoch_s
FROM access_log
WHERE backend IS NOT NULL AND backend <> '-' AND client IS NOT NULL AND user_agent IS NOT NULL
"""


def with_hits(select: str) -> str:
    """A statement that reads the cleaned hits as ``hits``."""
    return f"WITH hits AS ({PREPARED_HITS_SQL})\n{select}"


def load_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, enriched hits of the access log in ``data_dir``."""
    return prepare.prepare_hits(read_access_log(spark, data_dir))


CLIENT_IP_SQL = "SELECT client, split_part(client, ':', 1) AS ip FROM access_log"


def client_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client address without its port, next to the client field."""
    return read_access_log(spark, data_dir).select("client", SF.client_ip("client").alias("ip"))


VISITOR_FINGERPRINT_SQL = (
    "SELECT client, user_agent, md5(split_part(client, ':', 1) || user_agent) AS id FROM access_log"
)


def visitor_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heuristic visitor identity: MD5 of the client IP followed by the user agent."""
    raw = read_access_log(spark, data_dir)
    return raw.select("client", "user_agent", SF.visitor_fingerprint(SF.client_ip("client"), "user_agent").alias("id"))


REQUEST_URL_SQL = "SELECT request, string_split(request, ' ')[2] AS url FROM access_log"


def request_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second token of each request line, with no normalization."""
    return read_access_log(spark, data_dir).select("request", SF.request_url("request").alias("url"))


REQUEST_LATENCY_SQL = """
SELECT request_processing_time, backend_processing_time, response_processing_time,
  request_processing_time + backend_processing_time + response_processing_time AS processing_time
FROM access_log
"""


def request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total processing time of each request over its three phases."""
    raw = read_access_log(spark, data_dir)
    return raw.select(
        "request_processing_time",
        "backend_processing_time",
        "response_processing_time",
        SF.processing_time().alias("processing_time"),
    )


REQUEST_BYTES_SQL = (
    "SELECT received_bytes, sent_bytes, received_bytes + sent_bytes AS bytes_exchanged FROM access_log"
)


def request_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes received plus bytes sent by each request."""
    raw = read_access_log(spark, data_dir)
    return raw.select("received_bytes", "sent_bytes", SF.bytes_exchanged().alias("bytes_exchanged"))


EVENT_SECONDS_SQL = """
SELECT request_timestamp, CAST(floor(epoch_us(request_timestamp) / 1000000) AS BIGINT) AS epoch_s
FROM access_log
"""


def event_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request time as whole epoch seconds, the unit of gaps and durations."""
    raw = read_access_log(spark, data_dir)
    return raw.select("request_timestamp", SF.epoch_seconds("request_timestamp").alias("epoch_s"))


SERVED_REQUESTS_SQL = "SELECT * FROM access_log WHERE backend IS NOT NULL AND backend <> '-'"


def served_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that reached a backend."""
    return prepare.served(read_access_log(spark, data_dir))


IDENTIFIED_REQUESTS_SQL = """
SELECT *, md5(split_part(client, ':', 1) || user_agent) AS id
FROM access_log WHERE client IS NOT NULL AND user_agent IS NOT NULL
"""


def identified_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that carry a visitor fingerprint, with the fingerprint added."""
    return prepare.identified(read_access_log(spark, data_dir))


def prepared_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served, fingerprinted requests with IP, URL, latency, bytes and whole-second time."""
    return load_hits(spark, data_dir)


DISTINCT_IPS_SQL = with_hits("SELECT count(DISTINCT ip) AS distinct_ips FROM hits")


def distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct client IPs among cleaned hits."""
    return profile.distinct_count(load_hits(spark, data_dir).select("ip"), "ip", "distinct_ips")


DISTINCT_VISITORS_SQL = with_hits("SELECT count(DISTINCT id) AS distinct_visitors FROM hits")


def distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct fingerprints among cleaned hits."""
    return profile.distinct_count(load_hits(spark, data_dir).select("id"), "id", "distinct_visitors")


def approx_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct client IPs among cleaned hits."""
    return profile.approx_distinct_count(load_hits(spark, data_dir).select("ip"), "ip", "approx_distinct_ips")


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct fingerprints among cleaned hits."""
    hits = load_hits(spark, data_dir).select("id")
    return profile.approx_distinct_count(hits, "id", "approx_distinct_visitors")


VISITORS_PER_IP_SQL = with_hits("SELECT ip, count(*) AS hits, count(DISTINCT id) AS visitors FROM hits GROUP BY ip")


def visitors_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many fingerprints share each client IP."""
    return profile.visitors_per_ip(load_hits(spark, data_dir).select("ip", "id"))

