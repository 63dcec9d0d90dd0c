"""Session-time measures and rankings of the most engaged visitors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fractions reported by the duration-quantile summary.
DEFAULT_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)

# Column names of the two engagement measures: the longest and the mean session.
MEASURE_NAMES = {"max": "session_duration", "avg": "avg_duration"}


def overall_average_duration(sessions: DataFrame) -> DataFrame:
    """One row: mean duration over all sessions with a duration (a mean over sessions)."""
    return sessions.agg(F.avg("duration").alias("avg_duration"))


def average_duration_per_key(sessions: DataFrame, key: str = "ip") -> DataFrame:
    """Mean session duration of each key; one-hit sessions count as 0."""
    return sessions.groupBy(key).agg(F.avg("duration").alias("avg_duration"))


def most_engaged(
    sessions: DataFrame,
    key: str = "ip",
    by: str = "max",
    limit: int | None = None,
) -> DataFrame:
    """Keys ranked by their longest (``by="max"``) or mean (``by="avg"``) session.

    Ordered by the measure descending with NULLs last, then by key ascending,
    so ties are broken deterministically.  With ``limit`` Spark plans a top-k
    (each task keeps its best ``limit`` rows) instead of a global sort.
    """
    if by not in MEASURE_NAMES:
        raise ValueError(f"by must be 'max' or 'avg', not {by!r}")
    name = MEASURE_NAMES[by]
    measure = getattr(F, by)("duration").alias(name)
    ranked = sessions.groupBy(key).agg(measure).orderBy(F.col(name).desc_nulls_last(), F.col(key).asc())
    return ranked.limit(limit) if limit is not None else ranked


def duration_quantiles(
    sessions: DataFrame,
    fractions: Sequence[float] = DEFAULT_QUANTILES,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate duration quantiles over sessions with a duration.

    ``percentile_approx`` merges mergeable summaries per task, so this is one
    partial aggregation and no sort.  The rank error is at most ``1/accuracy``
    of the session count and every value returned is an observed duration.
    One row per fraction; NULL when there are no sessions.
    """
    qs = [float(q) for q in fractions]
    summary = sessions.agg(
        F.percentile_approx("duration", F.array(*[F.lit(q) for q in qs]), accuracy).alias("_at")
    )
    exploded = summary.select(F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("_i", "q"), "_at")
    return exploded.select(
        F.col("q").cast("double").alias("q"),
        F.get(F.col("_at"), F.col("_i")).cast("bigint").alias("duration_at"),
    )
