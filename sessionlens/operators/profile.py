"""Profile of a raw access log: balancers, time span, invalid and odd records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens import functions as SF


def distinct_balancers(raw: DataFrame) -> DataFrame:
    """One row per distinct ``elb`` value, compared exactly; NULL is one value."""
    return raw.select("elb").distinct()


def log_time_range(raw: DataFrame) -> DataFrame:
    """One row: first and last non-NULL request time."""
    return raw.agg(
        F.min("request_timestamp").alias("first_time"),
        F.max("request_timestamp").alias("last_time"),
    )


def invalid_record_count(raw: DataFrame) -> DataFrame:
    """One row: rows with backend '-' or any -1 latency; repeated rows count each time."""
    return raw.agg(F.count_if(SF.invalid_record()).cast("bigint").alias("invalid_count"))


def backend_status(raw: DataFrame, code: int = 404) -> DataFrame:
    """Balancer status code of every row whose backend answered ``code``."""
    return raw.where(F.col("backend_status_code") == F.lit(code)).select("elb_status_code")


def placeholder_requests(raw: DataFrame, placeholder: str = "---") -> DataFrame:
    """Rows whose request line equals ``placeholder`` exactly."""
    return raw.where(F.col("request") == F.lit(placeholder))


def log_profile(raw: DataFrame) -> DataFrame:
    """One-row profile of the raw log, computed in a single pass.

    ``balancer_count`` counts distinct non-NULL balancer names; the other
    counts include repeated rows.
    """
    return raw.agg(
        F.count_distinct("elb").cast("bigint").alias("balancer_count"),
        F.min("request_timestamp").alias("first_time"),
        F.max("request_timestamp").alias("last_time"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_if(SF.invalid_record()).cast("bigint").alias("invalid_count"),
        F.count_if(F.coalesce(F.col("backend_status_code") == F.lit(404), F.lit(False)))
        .cast("bigint")
        .alias("backend_404_count"),
        F.count_if(F.coalesce(F.col("request") == F.lit("---"), F.lit(False)))
        .cast("bigint")
        .alias("placeholder_count"),
    )


def distinct_count(hits: DataFrame, key: str, name: str) -> DataFrame:
    """One row: exact number of distinct non-NULL ``key`` values."""
    return hits.agg(F.count_distinct(key).cast("bigint").alias(name))


def approx_distinct_count(hits: DataFrame, key: str, name: str, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of distinct ``key`` values.

    Each task keeps a fixed-size sketch, so memory does not grow with the data.
    With the default ``rsd`` of 1% the estimate is far inside a 5% error budget.
    """
    return hits.agg(F.approx_count_distinct(key, rsd).cast("double").alias(name))


def visitors_per_ip(hits: DataFrame) -> DataFrame:
    """Per IP: its hits and the number of distinct fingerprints seen with it."""
    return hits.groupBy("ip").agg(
        F.count(F.lit(1)).cast("bigint").alias("hits"),
        F.count_distinct("id").cast("bigint").alias("visitors"),
    )
