"""Fixed schemas of the access log and of the tables derived from it."""

from pyspark.sql import types as T

# The 15 fields of a classic load-balancer access-log line, in log order.
ACCESS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("request_timestamp", T.TimestampType()),
        T.StructField("elb", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("backend", T.StringType()),
        T.StructField("request_processing_time", T.DoubleType()),
        T.StructField("backend_processing_time", T.DoubleType()),
        T.StructField("response_processing_time", T.DoubleType()),
        T.StructField("elb_status_code", T.IntegerType()),
        T.StructField("backend_status_code", T.IntegerType()),
        T.StructField("received_bytes", T.LongType()),
        T.StructField("sent_bytes", T.LongType()),
        T.StructField("request", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("ssl_cipher", T.StringType()),
        T.StructField("ssl_protocol", T.StringType()),
    ]
)

LOG_COLUMNS = [f.name for f in ACCESS_LOG_SCHEMA.fields]

# Columns that enrichment adds to a cleaned hit.
HIT_EXTRA_COLUMNS = ["ip", "id", "url", "processing_time", "bytes_exchanged", "epoch_s"]

# Columns of a session summary, after the key and the session number.
SESSION_MEASURES = [
    "total_requests",
    "start_time",
    "end_time",
    "duration",
    "processing_time",
    "bytes_exchanged",
]

# Carried state of a sessionizing run: one open session per client IP.
OPEN_SESSION_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("last_time", T.TimestampType()),
        T.StructField("total_requests", T.LongType()),
        T.StructField("processing_time", T.DoubleType()),
        T.StructField("bytes_exchanged", T.LongType()),
    ]
)

# Inactivity that ends a session, in whole seconds.
DEFAULT_GAP_SECONDS = 900
