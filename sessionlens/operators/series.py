"""The log as series over time: lasting changes of a balancer's latency, and a forecast of the load."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens import functions as SF

DAY_MINUTES = 1440

# Minutes before a minute over which its forecast looks back, as means.
LOOK_BACK = (1, 5, 15, 60)


def _period(seconds: int) -> Column:
    return F.floor(F.unix_seconds("request_timestamp") / F.lit(seconds))


def hourly_median_latency(raw: DataFrame) -> DataFrame:
    """``elb, h, latency``: exact median over valid records of each balancer and hour since the epoch.

    A first count over some thousand ranges of latency tells in which of them
    the middle values of an hour lie; only these ranges are then looked at value
    by value, so no task holds all latencies of a busy hour.
    """
    latency = SF.processing_time()
    valid = raw.where(~SF.invalid_record() & F.col("request_timestamp").isNotNull() & latency.isNotNull())
    valid = valid.select("elb", _period(3600).alias("h"), latency.alias("latency"))
    valid = valid.withColumn("range", F.floor(F.signum("latency") * F.log1p(F.abs("latency") * 1e6) * 200))

    hour = Window.partitionBy("elb", "h")
    ranges = valid.groupBy("elb", "h", "range").agg(F.count("*").alias("n"))
    ranges = ranges.withColumn("upto", F.sum("n").over(hour.orderBy("range"))).withColumn("total", F.sum("n").over(hour))
    ranges = ranges.withColumn("low", F.floor((F.col("total") + 1) / 2)).withColumn("high", F.floor(F.col("total") / 2) + 1)
    holds = lambda rank: ((F.col(rank) > F.col("upto") - F.col("n")) & (F.col(rank) <= F.col("upto"))).cast("int")
    middle = ranges.where(holds("low") + holds("high") > 0)
    middle = middle.select(F.col("elb").alias("e"), F.col("h").alias("at"), F.col("range").alias("r"), (F.col("upto") - F.col("n")).alias("before"), "low", "high")

    near = valid.join(middle, F.col("elb").eqNullSafe(F.col("e")) & (F.col("h") == F.col("at")) & (F.col("range") == F.col("r")))
    values = near.groupBy("elb", "h", "range", "before", "low", "high", "latency").agg(F.count("*").alias("n"))
    place = Window.partitionBy("elb", "h", "range").orderBy("latency")
    values = values.withColumn("upto", F.col("before") + F.sum("n").over(place))
    times = holds("low") + holds("high")
    return values.where(times > 0).groupBy("elb", "h").agg((F.sum(F.col("latency") * times) / 2).alias("latency"))


def steady_periods(values: np.ndarray) -> list[int]:
    """Starts of the consecutive periods into which a series falls.

    They make the squared deviations from each period's mean, plus a price for
    every period, least.  The price is three times the noise between neighbours
    (half their mean squared difference) times the logarithm of the length.
    Ties take the fewest periods, then the earliest cuts.
    """
    n = len(values)
    y = values - values.mean()
    price = 1.5 * np.mean(np.diff(y) ** 2) * np.log(n) if n > 1 else 0.0
    sums, squares = np.r_[0, np.cumsum(y)], np.r_[0, np.cumsum(y * y)]
    close = 1e-12 * squares[-1]
    # Least cost of the series from each place on, its number of periods, and where the first of them ends.
    cost, periods, end = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):
        inside = squares[i + 1 :] - squares[i] - (sums[i + 1 :] - sums[i]) ** 2 / np.arange(1, n - i + 1)
        total = np.maximum(inside, 0) + price + cost[i + 1 :]
        tied = np.flatnonzero(total <= total.min() + close)
        best = tied[np.argmin(periods[i + 1 + tied])]
        cost[i], periods[i], end[i] = total[best], periods[i + 1 + best] + 1, i + 1 + best
    starts = [0]
    while end[starts[-1]] < n:
        starts.append(int(end[starts[-1]]))
    return starts


def latency_shifts(raw: DataFrame) -> DataFrame:
    """Periods of steady latency of each balancer: ``elb, from_hour, to_hour, latency, change``.

    ``latency`` is the mean of the period's hourly medians, ``change`` that over
    the one of the period before: NULL for the first, and after a period of
    latency 0.  Hours without valid records are skipped.  Only the hourly
    medians of a balancer come together in one task.
    """

    def periods(hours: pd.DataFrame) -> pd.DataFrame:
        hours = hours.sort_values("h")
        h, y = hours["h"].to_numpy(), hours["latency"].to_numpy()
        starts = steady_periods(y)
        ends = [*starts[1:], len(y)]
        means = [float(y[a:b].mean()) for a, b in zip(starts, ends)]
        change = [None, *(b / a if a else None for a, b in zip(means, means[1:]))]
        rows = {"elb": hours["elb"].iloc[0], "a": h[starts], "b": h[np.array(ends) - 1], "latency": means, "change": change}
        return pd.DataFrame(rows).astype({"change": "Float64"})

    found = hourly_median_latency(raw).groupBy("elb").applyInPandas(periods, "elb string, a long, b long, latency double, change double")
    hour = lambda name: F.timestamp_seconds(F.col(name) * 3600)
    return found.select("elb", hour("a").alias("from_hour"), hour("b").alias("to_hour"), "latency", "change")


def requests_by_minute(raw: DataFrame) -> DataFrame:
    """``m, nth, requests``: every minute from the first to the last with a row, counted since the epoch and from 0."""
    counts = raw.where(F.col("request_timestamp").isNotNull()).groupBy(_period(60).alias("m")).agg(F.count("*").alias("requests"))
    span = counts.agg(F.min("m").alias("first"), F.max("m").alias("last")).where("first IS NOT NULL")
    every = span.select("first", F.explode(F.sequence("first", "last")).alias("m"))
    return every.join(counts, "m", "left").select("m", (F.col("m") - F.col("first")).alias("nth"), F.coalesce("requests", F.lit(0)).alias("requests"))


def load_history(minutes: DataFrame) -> DataFrame:
    """``minutes`` with ``last_1``, ``last_5`` and so on: mean requests of the minutes just before.

    Each day is worked out on its own, with the last hour of the day before.
    """
    day = F.floor(F.col("m") / DAY_MINUTES)
    days = minutes.withColumn("own", day).withColumn("day", F.explode(F.array(day, day + 1)))
    days = days.where((F.col("own") == F.col("day")) | (F.col("m") >= F.col("day") * DAY_MINUTES - max(LOOK_BACK)))
    before = Window.partitionBy("day").orderBy("m")
    means = [F.avg("requests").over(before.rowsBetween(-n, -1)).alias(f"last_{n}") for n in LOOK_BACK]
    return days.select("*", *means).where("own = day").drop("own", "day")


def fit_load(history: DataFrame, taught_minutes: int = DAY_MINUTES) -> PipelineModel:
    """A linear model of the next minute's requests, learned from the first ``taught_minutes`` alone."""
    gather = VectorAssembler(inputCols=[f"last_{n}" for n in LOOK_BACK], outputCol="features")
    taught = history.where(F.col("nth").between(1, taught_minutes - 1))
    line = LinearRegression(labelCol="requests", regParam=1e-6).fit(gather.transform(taught))
    return PipelineModel([gather, line])


def forecast_load(history: DataFrame, model: PipelineModel) -> DataFrame:
    """``minute, nth, requests, forecast, last_1`` for every minute but the first, the forecast never below 0."""
    expected = model.transform(history.where("nth > 0"))
    minute = F.timestamp_seconds(F.col("m") * 60).alias("minute")
    return expected.select(minute, "nth", "requests", F.greatest("prediction", F.lit(0.0)).alias("forecast"), "last_1")
