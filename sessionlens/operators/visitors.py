"""Who the visitors are: people behind several fingerprints, crawlers, and distinct visitors of any span of hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators.sessionize import DEFAULT_BUCKET_SECONDS, second_gaps
from sessionlens.sources.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (``a, b``): the smallest node that a chain of links reaches.

    Each round ties every node's larger neighbours, then its smaller ones, to
    the smallest of them, until each component is a star around its smallest
    node.  The rounds grow with the logarithm of a chain's length.  Smallest
    neighbours are found before the shuffle, so a node with many links is no
    burden to one task.  Links of a node to itself name a component of one.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        # An edge leads from the larger node `a` to the smaller `b`.  In a star, no node is larger in two edges, or both.
        larger = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
        ends = larger.union(edges.select("b", F.lit(0), F.lit(1)))
        ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
        if ends.where("up > 1 OR (up = 1 AND down > 0)").isEmpty():
            break
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        edges = stored(edges, "links")
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        inner = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(inner.union(least).distinct(), "links")
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def visitor_identities(hits: DataFrame, max_agents: int = 10, max_ips: int = 3) -> DataFrame:
    """``id, person``: fingerprints that likely belong to one person, named by the smallest of them.

    Visitors are linked if they share an address that at most ``max_agents``
    user agents use (more mean a proxy), or a user agent seen at no more than
    ``max_ips`` addresses (more mean a common browser).  Links carry on.  A
    visitor without links is a person alone.

    Only addresses and agents within these limits bring their visitors
    together, each to its smallest one, so a proxy's visitors never meet.
    """
    seen = hits.select("id", "ip", "user_agent").distinct()
    shared = []
    for key, other, most in (("ip", "user_agent", max_agents), ("user_agent", "ip", max_ips)):
        # (ip, user_agent) is distinct, so counting rows counts the other column's values.
        least = seen.groupBy(key).agg(F.count(other).alias("n"), F.min("id").alias("b")).where(F.col("n") <= most)
        shared.append(seen.join(least, key).select(F.col("id").alias("a"), "b"))
    alone = seen.select(F.col("id").alias("a"), F.col("id").alias("b"))
    links = stored(shared[0].union(shared[1]).union(alone).distinct(), "shared")
    return connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("person"))


def request_rhythm(hits: DataFrame, min_gap: int = 10, min_gaps: int = 20, min_share: float = 0.5) -> DataFrame:
    """Visitors with at least ``min_gaps`` gaps of ``min_gap`` seconds or more, and how regular these are.

    One row per visitor: ``id, gaps, usual_gap, regular_share, machine_like``.
    The usual gap is the whole number of seconds with the most gaps at most one
    second away, the smallest if several tie; ``regular_share`` is the share of
    those gaps, and a visitor with ``min_share`` or more of them is
    ``machine_like``.  Hits without a time count for nothing, and hits within
    one second count once.

    Gaps are counted by length before the shuffle: what a busy visitor sends
    grows with the number of different gaps, not of hits.
    """
    seconds = hits.where(F.col("epoch_s").isNotNull()).groupBy("id", "epoch_s").agg(F.count(F.lit(1)).alias("n_hits"))
    gaps = second_gaps(seconds, ["id"], DEFAULT_BUCKET_SECONDS).where(F.col("gap") >= min_gap)
    lengths = gaps.groupBy("id", "gap").agg(F.count(F.lit(1)).alias("n"))
    # Each length counts for itself and for its two neighbours; only the row for itself adds to the total.
    near = lengths.select("id", "n", "gap", F.explode(F.array(F.col("gap") - 1, F.col("gap"), F.col("gap") + 1)).alias("g"))
    near = near.groupBy("id", "g").agg(F.sum("n").alias("near"), F.sum(F.when(F.col("g") == F.col("gap"), F.col("n")).otherwise(0)).alias("own"))
    best = F.max(F.when(F.col("g") >= min_gap, F.struct("near", (-F.col("g")).alias("g"))))
    found = near.groupBy("id").agg(F.sum("own").alias("gaps"), best.alias("best")).where(F.col("gaps") >= min_gaps)
    share = F.col("best.near") / F.col("gaps")
    usual = (-F.col("best.g")).cast("long").alias("usual_gap")
    return found.select("id", "gaps", usual, share.alias("regular_share"), (share >= min_share).alias("machine_like"))


def store_hourly_visitors(hits: DataFrame, path: str, log2_size: int = 14) -> None:
    """Store one summary of the distinct visitors of each UTC hour in the table at ``path``.

    A summary is a HyperLogLog sketch of at most ``2 ** log2_size`` bytes or so,
    whatever the hour's traffic; 14 gives a standard error below 1%.  Hours
    that ``hits`` hold replace their stored summaries, and others stay, so an
    hour can be run again.  Hits without a time are left out.
    """
    hour = F.floor(F.unix_seconds("request_timestamp") / 3600).alias("hour")
    sketches = hits.where(F.col("request_timestamp").isNotNull()).groupBy(hour).agg(F.hll_sketch_agg("id", F.lit(log2_size)).alias("visitors"))
    sketches.write.partitionBy("hour").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def visitors_in_spans(spark: SparkSession, path: str, span_hours: Sequence[int]) -> DataFrame:
    """Estimated distinct visitors of the spans that end with each stored hour, from the summaries alone.

    One row per stored hour and length: ``hour, span_hours, visitors``.  Hours
    without a summary count as empty.
    """
    stored = spark.read.schema("visitors binary, hour long").parquet(path)
    ends = stored.select("hour", F.explode(F.array(*map(F.lit, span_hours))).alias("span_hours"))
    # A summary belongs to the spans that end with it or up to their length later.
    lengths = F.explode(F.array(*map(F.lit, span_hours))).alias("span_hours")
    parts = stored.select("visitors", "hour", lengths).select(
        "visitors", "span_hours", F.explode(F.sequence(F.col("hour"), F.col("hour") + F.col("span_hours") - 1)).alias("hour"))
    found = parts.join(ends, ["hour", "span_hours"], "left_semi").groupBy("hour", "span_hours").agg(F.hll_union_agg("visitors").alias("all"))
    hour = F.timestamp_seconds(F.col("hour") * 3600).alias("hour")
    return found.select(hour, "span_hours", F.hll_sketch_estimate("all").cast("double").alias("visitors"))
