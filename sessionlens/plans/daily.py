"""Day-by-day session runs written as a table partitioned by UTC day.

Some teams sessionize each calendar day of logs as its own run, so a
session never crosses midnight and a day can be recomputed alone.  The table
is written with dynamic partition overwrite: rerunning some days replaces
exactly those day partitions and leaves the others untouched.  A rerun day gets
one row without a session number, which readers leave out, so that its
partition is replaced even when it has no hits left.
"""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens import functions as SF
from sessionlens.operators import summarize
from sessionlens.schema import DEFAULT_GAP_SECONDS, SESSION_MEASURES


def daily_session_summaries(hits: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """IP session summaries with each UTC day sessionized on its own, plus ``day``.

    Hits without a time belong to no day and are left out.  Session numbers
    start from 1 in every day.
    """
    timed = hits.where(F.col("request_timestamp").isNotNull()).withColumn("day", SF.utc_day("epoch_s"))
    sessions = summarize.session_summaries(timed, ["day", "ip"], gap_seconds)
    return sessions.select("ip", "session_id", *SESSION_MEASURES, "day")


def on_days(ts, days: Sequence[dt.date]):
    """Timestamp range test for whole UTC days; it reaches the Parquet scan as min/max filters."""
    test = F.lit(False)
    for d in days:
        start = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
        test = test | ((ts >= F.lit(start)) & (ts < F.lit(start + dt.timedelta(days=1))))
    return test


def write_days(
    hits: DataFrame,
    path: str,
    days: Sequence[dt.date] | None = None,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
) -> None:
    """Sessionize the given days (all by default) and replace those partitions under ``path``."""
    if days is not None:
        hits = hits.where(on_days(F.col("request_timestamp"), days))
    sessions = daily_session_summaries(hits, gap_seconds)
    if days:
        replaced = hits.sparkSession.createDataFrame([(d,) for d in days], "day date")
        sessions = sessions.unionByName(replaced, allowMissingColumns=True)
    (
        sessions.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_days(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The day-partitioned table with its declared column types."""
    return spark.read.schema(schema).parquet(path).where("session_id IS NOT NULL").select(*schema.fieldNames())
