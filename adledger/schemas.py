"""Schemas and constants shared by every job."""

from pyspark.sql import types as T

# Epoch milliseconds of 3000-01-01T00:00:00Z; the timeline key stores
# MAX_TIMESTAMP_MS - event_ms so that ascending key order is newest first.
MAX_TIMESTAMP_MS = 32503680000000

# The single column family the timeline writes, and its three qualifiers.
EVENT_FAMILY = "event_data"
CELL_QUALIFIERS = ("event_type", "product_id", "revenue")

# Top-level keys of a well-formed event payload, sorted.
STANDARD_PAYLOAD_KEYS = (
    "event_id",
    "event_timestamp",
    "event_type",
    "product_id",
    "revenue",
    "user_id",
)

# Reject stages and reasons, in the order the tests are applied.
STAGE_PARSE = "parse"
STAGE_KEY = "key"
REASON_BAD_UTF8 = "bad_utf8"
REASON_MALFORMED = "malformed_json"
REASON_NOT_OBJECT = "not_object"
REASON_SCHEMA = "schema_mismatch"
REASON_NO_TIMESTAMP = "no_timestamp"

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("cell_ts", T.TimestampType()),
    ]
)
CELL_COLUMNS = [f.name for f in CELL_SCHEMA.fields]

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
    ]
)

PARSED_COLUMNS = [
    "message_id",
    "publish_time",
    "event_id",
    "user_id",
    "event_type",
    "product_id",
    "event_timestamp",
    "revenue",
    "present_keys",
]

REJECT_COLUMNS = ["message_id", "publish_time", "payload", "stage", "reason"]

TIMELINE_ROW_COLUMNS = ["row_key", "user_id", "event_type", "product_id", "revenue"]

EVENT_STRUCT = "struct<row_key:string,event_type:string,product_id:string,revenue:string>"
