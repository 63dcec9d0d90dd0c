"""Scalar column expressions over access-log fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.  Each takes column names (or
``Column`` objects) so the same rule serves tables with other names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def client_ip(client: str | Column = "client") -> Column:
    """Text of ``client`` before its first ':'; all of it when there is none.

    The port is dropped on purpose so that one address on several ports is one
    visitor.  An IPv6 client keeps only its first group.  NULL stays NULL.
    """
    return F.substring_index(_c(client), ":", 1)


def visitor_fingerprint(ip: str | Column = "ip", user_agent: str | Column = "user_agent") -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of ``ip`` followed by ``user_agent``.

    There is no separator, so the identity is a heuristic: '10.0.0.1' with '1X'
    hashes like '10.0.0.11' with 'X'.  A NULL part gives a NULL fingerprint.
    """
    return F.md5(F.concat(_c(ip), _c(user_agent)))


def request_url(request: str | Column = "request") -> Column:
    """Second token of the request line split on every single space.

    ``get`` returns NULL past the end of the array, so a line without a space
    (or a NULL line) gives NULL instead of failing under ANSI mode.  URLs are
    not normalized.
    """
    return F.get(F.split(_c(request), " "), 1)


def processing_time(
    request_time: str | Column = "request_processing_time",
    backend_time: str | Column = "backend_processing_time",
    response_time: str | Column = "response_processing_time",
) -> Column:
    """Total latency of the three phases; NULL if any part is NULL.

    The -1 sentinel of unserved requests is added like any other value.
    """
    return _c(request_time) + _c(backend_time) + _c(response_time)


def bytes_exchanged(received: str | Column = "received_bytes", sent: str | Column = "sent_bytes") -> Column:
    """Bytes received plus bytes sent; NULL if either is NULL."""
    return _c(received) + _c(sent)


def epoch_seconds(ts: str | Column = "request_timestamp") -> Column:
    """Whole seconds since the epoch, rounded down, independent of the session time zone."""
    return F.unix_seconds(_c(ts))


def utc_day(epoch_s: str | Column = "epoch_s") -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_c(epoch_s) / F.lit(86400)).cast("int"))


def invalid_record() -> Column:
    """True for a raw record not served by a backend or carrying a -1 latency.

    A NULL in one test makes that test false, so a NULL backend alone is not
    counted.
    """
    tests = [
        F.col("backend") == F.lit("-"),
        F.col("request_processing_time") == F.lit(-1.0),
        F.col("backend_processing_time") == F.lit(-1.0),
        F.col("response_processing_time") == F.lit(-1.0),
    ]
    expr = F.coalesce(tests[0], F.lit(False))
    for t in tests[1:]:
        expr = expr | F.coalesce(t, F.lit(False))
    return expr
