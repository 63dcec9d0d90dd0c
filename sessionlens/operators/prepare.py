"""Cleaning and enrichment of raw access-log rows into sessionizable hits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens import functions as SF
from sessionlens.schema import LOG_COLUMNS


def served(raw: DataFrame) -> DataFrame:
    """Rows whose request reached a backend: ``backend`` neither NULL nor '-'.

    Only the backend is tested: rows with -1 latencies, 4xx or 5xx codes or a
    NULL time stay.  Both tests are pushed into the Parquet scan.
    """
    return raw.where(F.col("backend").isNotNull() & (F.col("backend") != F.lit("-")))


def identified(raw: DataFrame) -> DataFrame:
    """Rows that carry a visitor fingerprint, with the fingerprint added as ``id``.

    A row needs a client and a user agent; an empty or '-' agent is a value.
    Testing the two inputs instead of the hash lets the scan skip the rows.
    """
    kept = raw.where(F.col("client").isNotNull() & F.col("user_agent").isNotNull())
    return kept.withColumn("id", SF.visitor_fingerprint(SF.client_ip("client"), "user_agent"))


def enrich(df: DataFrame) -> DataFrame:
    """Add ip, id, url, processing_time, bytes_exchanged and epoch_s to log rows."""
    ip = SF.client_ip("client")
    return df.select(
        *[F.col(c) for c in LOG_COLUMNS],
        ip.alias("ip"),
        SF.visitor_fingerprint(ip, "user_agent").alias("id"),
        SF.request_url("request").alias("url"),
        SF.processing_time().alias("processing_time"),
        SF.bytes_exchanged().alias("bytes_exchanged"),
        SF.epoch_seconds("request_timestamp").alias("epoch_s"),
    )


def prepare_hits(raw: DataFrame) -> DataFrame:
    """Served, fingerprinted requests with the six derived columns.

    Filtering comes before any sessionizing, so a dropped request can never
    bridge two sessions.  Repeated rows are kept as separate hits.
    """
    kept = served(raw).where(F.col("client").isNotNull() & F.col("user_agent").isNotNull())
    return enrich(kept)
