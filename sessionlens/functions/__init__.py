"""Column expressions used to enrich access-log rows."""

from sessionlens.functions.columns import (
    bytes_exchanged,
    client_ip,
    epoch_seconds,
    invalid_record,
    processing_time,
    request_url,
    utc_day,
    visitor_fingerprint,
)

__all__ = [
    "bytes_exchanged",
    "client_ip",
    "epoch_seconds",
    "invalid_record",
    "processing_time",
    "request_url",
    "utc_day",
    "visitor_fingerprint",
]
