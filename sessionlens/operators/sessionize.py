"""Inactivity sessions over keyed, timestamped hits.

A hit opens a session when no earlier hit of its key exists or when its whole
second lies more than ``gap_seconds`` after the key's previous hit.  The
session number is the count of opening hits at or before the hit, from 1, so
hits in one second always share a session.  Hits whose time is NULL sort
first: a key's ``k`` such hits all get session ``k`` and its timed sessions
count on from ``k + 1``.

Why not one window per key
--------------------------
``Window.partitionBy(key).orderBy(t)`` puts every hit of a key into one task.
A proxy or crawler address can hold a large share of all rows, and a window
partition cannot be split by adaptive execution.  The numbering here is
instead computed in bounded steps:

1. Order the hits inside ``(key, hour bucket)`` groups, so a hot key spreads
   over as many tasks as it has active hours.  Gaps inside the bucket cut it
   into session fragments, numbered from 0 within the bucket.  This is the
   only time that hits are shuffled: few hits share a key and a second, so
   combining those first would send nearly every row twice.
2. Summarize each fragment to one row: first and last second and the
   measures.  A fragment is either a whole session or a piece of one that
   crosses a bucket edge; a bucket holds at most
   ``bucket_seconds / gap_seconds + 1`` fragments, so a key has only a few
   per hour of activity.
3. Run gaps and islands over a key's fragments in time order: a fragment
   opens a session when its first second lies more than the threshold after
   the previous fragment's last second.  The running count of openings is the
   session number.

Session summaries group the numbered fragments by session, so the whole
chain is scan, one shuffle of the hits, and one shuffle of fragments, with no
join.  Per-hit numbers expand each numbered fragment into the minutes
it covers (a minute meets at most one fragment of a key) and join the hits on
``(key, minute)``: one match per hit, spread by minute across tasks.

The result equals the single-window definition exactly, for any input order
or partitioning.

Session numbers depend on the input range: loading earlier logs renumbers a
key's sessions, and running day by day splits sessions at midnight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.schema import DEFAULT_GAP_SECONDS

# Width of the time buckets that bound a window partition, in seconds.
DEFAULT_BUCKET_SECONDS = 3600

# Width of the slices that carry session numbers back to hits, in seconds;
# it divides the bucket width and is far below the inactivity threshold.
SLICE_SECONDS = 60

# Stand-in bucket and second for NULL times: below every real value, so the
# NULL-time group sorts first and can take part in equi-joins.
_NULL_SLOT = -(2**63)


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _bucket(epoch_s: Column, bucket_seconds: int) -> Column:
    return F.coalesce(F.floor(epoch_s / F.lit(bucket_seconds)), F.lit(_NULL_SLOT))


def fragments(
    rows: DataFrame,
    key: str | Sequence[str],
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``_bucket`` and ``_frag`` (fragment number within the bucket) to hits or per-second rows.

    ``rows`` hold whole seconds in ``epoch_s`` (NULL for hits without a time);
    rows of one second share a fragment, and other columns are carried through.
    """
    keys = _keys(key)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy("epoch_s")
    s = rows.withColumn("_bucket", _bucket(F.col("epoch_s"), bucket_seconds))
    prev = F.lag("epoch_s").over(in_bucket)
    cut = F.when(prev.isNotNull() & ((F.col("epoch_s") - prev) > F.lit(gap_seconds)), 1).otherwise(0)
    s = s.withColumn("_cut", cut)
    return s.withColumn(
        "_frag", F.sum("_cut").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).drop("_cut")


def number_fragments(frags: DataFrame, key: str | Sequence[str], gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Add ``session_id`` to one row per fragment (``_lo``, ``_hi``, ``_n_hits`` needed).

    The NULL-time fragment of a key holds its ``k`` NULL-time hits; it sorts
    first and gets session ``k``, and the key's timed sessions count on.
    """
    keys = _keys(key)
    by_key = Window.partitionBy(*keys).orderBy("_bucket", "_frag")
    prev_hi = F.lag("_hi").over(by_key)
    opens = (
        F.when(F.col("_bucket") == F.lit(_NULL_SLOT), F.col("_n_hits"))
        .when(prev_hi.isNull() | ((F.col("_lo") - prev_hi) > F.lit(gap_seconds)), F.lit(1))
        .otherwise(F.lit(0))
    )
    numbered = frags.withColumn("_opens", opens)
    running = F.sum("_opens").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return numbered.withColumn("session_id", running.cast("bigint")).drop("_opens")


def number_seconds(
    seconds: DataFrame,
    key: str | Sequence[str],
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``session_id`` to a table with one row per key and second.

    ``seconds`` needs the key columns, ``epoch_s`` and ``n_hits`` (hits in
    that second; it is the session number of the NULL-time row).  Other
    columns are carried through.
    """
    keys = _keys(key)
    width = slice_width(gap_seconds, bucket_seconds)
    slices = session_slices(numbered_fragments(seconds, keys, gap_seconds, bucket_seconds), keys, width)
    return attach_sessions(seconds, slices, keys, width)


def numbered_fragments(
    seconds: DataFrame,
    key: str | Sequence[str],
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One row per session fragment: key, ``_bucket``, ``_lo``, ``_hi`` and ``session_id``.

    ``seconds`` are per-second rows with their number of hits, ``n_hits``, or hits with 1 each.
    """
    keys = _keys(key)
    s = fragments(seconds, keys, gap_seconds, bucket_seconds)
    frags = s.groupBy(*keys, "_bucket", "_frag").agg(
        F.min("epoch_s").alias("_lo"), F.max("epoch_s").alias("_hi"), F.sum("n_hits").alias("_n_hits")
    )
    return number_fragments(frags, keys, gap_seconds).select(*keys, "_bucket", "_lo", "_hi", "session_id")


def slice_width(gap_seconds: int, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> int:
    """Slice width for a threshold: a minute, or one second when the threshold is shorter.

    A slice must not be wider than the threshold (so it meets one fragment)
    and must divide the bucket width (so it never crosses a bucket edge).
    """
    width = SLICE_SECONDS if gap_seconds >= SLICE_SECONDS else 1
    if bucket_seconds % width:
        raise ValueError(f"bucket_seconds must be a multiple of {width}")
    return width


def _slice(epoch_s: Column, width: int) -> Column:
    return F.coalesce(F.floor(epoch_s / F.lit(width)), F.lit(_NULL_SLOT))


def session_slices(numbered: DataFrame, key: str | Sequence[str], width: int = SLICE_SECONDS) -> DataFrame:
    """The session of each minute a key was active: key, ``_slice`` and ``session_id``.

    Two fragments of a key lie more than the threshold apart, so a minute
    overlaps at most one of them, and minutes never cross a bucket edge.  A
    fragment covers at most a bucket's worth of minutes.  The NULL-time
    fragment has the NULL slot.
    """
    keys = _keys(key)
    covered = F.when(F.col("_lo").isNull(), F.array(F.lit(_NULL_SLOT))).otherwise(
        F.sequence(F.floor(F.col("_lo") / F.lit(width)), F.floor(F.col("_hi") / F.lit(width)))
    )
    return numbered.select(*keys, F.explode(covered).alias("_slice"), "session_id")


def second_gaps(
    seconds: DataFrame,
    key: str | Sequence[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``gap``: seconds since the key's previous timed second.

    ``seconds`` holds one row per key and second (``epoch_s`` NULL for the
    key's NULL-time hits).  The key's NULL-time row and its first timed
    second get NULL.

    The same hour buckets as :func:`fragments` keep hot keys spread out:
    one window per ``(key, bucket)`` gives every second but a bucket's first
    its gap.  A bucket's first second follows the last second of the key's
    previous active bucket, so a second window runs over the first and last
    rows of each bucket only (at most two per active hour) to fill those in.
    Both steps read the one windowed table, so there is no join and the input
    is read once.
    """
    keys = _keys(key)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy("epoch_s")
    s = seconds.withColumn("_bucket", _bucket(F.col("epoch_s"), bucket_seconds))
    s = s.withColumn("_prev", F.lag("epoch_s").over(in_bucket)).withColumn("_next", F.lead("epoch_s").over(in_bucket))
    inner = s.where(F.col("_prev").isNotNull()).withColumn("gap", F.col("epoch_s") - F.col("_prev"))
    edges = s.where(F.col("_prev").isNull() | F.col("_next").isNull())
    by_key = Window.partitionBy(*keys).orderBy(F.col("epoch_s").asc_nulls_first())
    firsts = edges.withColumn("gap", F.col("epoch_s") - F.lag("epoch_s").over(by_key)).where(F.col("_prev").isNull())
    return inner.unionByName(firsts).drop("_bucket", "_prev", "_next")


def session_map(
    hits: DataFrame,
    key: str | Sequence[str],
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One row per key and active slice (a minute by default) of ``hits`` with its ``session_id``.

    Join it to rows with :func:`attach_sessions` using the same ``gap_seconds``.
    """
    keys = _keys(key)
    width = slice_width(gap_seconds, bucket_seconds)
    return session_slices(hit_fragments(hits, keys, gap_seconds, bucket_seconds), keys, width)


def hit_fragments(
    hits: DataFrame,
    key: str | Sequence[str],
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """The :func:`numbered_fragments` of ``hits``."""
    keys = _keys(key)
    seconds = hits.select(*keys, "epoch_s", F.lit(1).alias("n_hits"))
    return numbered_fragments(seconds, keys, gap_seconds, bucket_seconds)


def place_in_sessions(
    rows: DataFrame,
    numbered: DataFrame,
    key: str | Sequence[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """``rows`` with the ``session_id`` of the numbered fragment that each lies in, NULL times included.

    The join is by key and hour bucket, in which a key has only a few
    fragments, and the fragment's first and last second pick the right one.
    ``numbered`` must come from the same ``bucket_seconds``.
    """
    keys = _keys(key)
    spans = numbered.select(*keys, "_bucket", "_lo", "_hi", "session_id")
    placed = rows.withColumn("_bucket", _bucket(F.col("epoch_s"), bucket_seconds)).join(spans, [*keys, "_bucket"])
    inside = F.col("epoch_s").isNull() | F.col("epoch_s").between(F.col("_lo"), F.col("_hi"))
    return placed.where(inside).drop("_bucket", "_lo", "_hi")


def attach_sessions(
    rows: DataFrame,
    slices: DataFrame,
    key: str | Sequence[str],
    width: int = SLICE_SECONDS,
) -> DataFrame:
    """Join session numbers onto rows by key and minute, NULL times included.

    The join key includes the minute, so a hot key's rows spread over many
    tasks, and each row meets exactly one session row.
    """
    keys = _keys(key)
    r = rows.withColumn("_slice", _slice(F.col("epoch_s"), width))
    return r.join(slices, on=[*keys, "_slice"], how="inner").drop("_slice")


def sessionize(
    hits: DataFrame,
    key: str | Sequence[str] = "ip",
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Every hit with the number of its session within ``key``.

    ``hits`` needs the key columns and ``epoch_s``; all columns are kept and
    ``session_id`` is appended.  Repeated rows stay separate hits.
    """
    keys = _keys(key)
    cols = hits.columns
    width = slice_width(gap_seconds, bucket_seconds)
    out = attach_sessions(hits, session_map(hits, keys, gap_seconds, bucket_seconds), keys, width)
    return out.select(*cols, "session_id")


def hit_gaps(
    hits: DataFrame,
    key: str | Sequence[str] = "ip",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """One row per hit: key, ``epoch_s`` and ``time_difference`` to the key's previous hit.

    Among hits of one second, one carries the gap from the previous second and
    the others get 0.  The key's first hit gets NULL; NULL-time hits sort first,
    get NULL and make the first timed hit NULL too.  The rows are built from
    per-second counts, so the multiset is deterministic.
    """
    keys = _keys(key)
    seconds = hits.groupBy(*keys, "epoch_s").agg(F.count(F.lit(1)).alias("n_hits"))
    pos = F.explode(F.sequence(F.lit(1), F.col("n_hits").cast("int"))).alias("_pos")
    rows = second_gaps(seconds, keys, bucket_seconds).select(*keys, "epoch_s", "gap", pos)
    diff = F.when(F.col("epoch_s").isNull(), F.lit(None)).when(F.col("_pos") == 1, F.col("gap")).otherwise(F.lit(0))
    return rows.select(*keys, "epoch_s", diff.cast("bigint").alias("time_difference"))


def session_boundaries(
    gaps: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
) -> DataFrame:
    """Add ``new_session``: 0 when ``time_difference`` is at most the threshold, else 1.

    A NULL difference (a key's first hit) opens a session.
    """
    flag = F.when(F.col("time_difference") <= F.lit(gap_seconds), F.lit(0)).otherwise(F.lit(1))
    return gaps.withColumn("new_session", flag.cast("int"))
