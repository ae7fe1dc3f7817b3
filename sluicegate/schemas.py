"""Schemas of the tables that the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Key columns that identify one enqueue attempt of a message, and one row of the delivery log.
MESSAGE_KEY = ("record_id", "attempt")
LOG_KEY = ("stream_id", "seq")

SECURITY_EVENTS = StructType(
    [
        StructField("asset_id", StringType()),
        StructField("event_type", StringType()),
        StructField("severity", StringType()),
        StructField("payload", StringType()),
        StructField("event_time", TimestampType()),
    ]
)

SCAN_FINDINGS = StructType(
    [
        StructField("finding_id", LongType(), nullable=False),
        StructField("score", DecimalType(6, 2)),
        StructField("found_on", DateType()),
        StructField("urgent", BooleanType()),
        StructField(
            "asset",
            StructType(
                [StructField("id", LongType()), StructField("zone", StringType())]
            ),
        ),
        StructField("tags", ArrayType(StringType())),
        StructField("meta", MapType(StringType(), StringType())),
    ]
)

MESSAGES = (
    "record_id bigint, stream_id bigint, arrived_at timestamp, content binary, "
    "attributes map<string,string>, attempt int"
)
PULLS = "record_id bigint, attempt int, batch_id bigint, stream_id bigint, pulled_at timestamp"
CAUSES = "array<struct<error_class:string,message:string>>"
DELIVERY_LOG = (
    "stream_id bigint, seq bigint, logged_at timestamp, kind string, batch_id bigint, "
    f"channel_id bigint, offset_id bigint, n_records int, n_bytes bigint, causes {CAUSES}"
)
CHANNELS = (
    "channel_id bigint, stream_id bigint, recreated_from bigint, opened_at timestamp, "
    "max_inflight int"
)
STREAM_SETTINGS = (
    "stream_id bigint, target string, batch_size string, max_inflight string, "
    "ack_timeout string, max_size string"
)
DEAD_LETTERS = "record_id bigint, stream_id bigint, failed_at timestamp, content binary"
RECEIPTS = "record_id bigint, delivered_at timestamp"
TOPIC_RECORDS = (
    "topic string, partition_no bigint, offset_no bigint, produced_at timestamp, "
    "record_key binary, record_value binary, "
    "headers array<struct<header_key:string,header_value:binary>>"
)
SYSLOG_LINES = "line_id bigint, received_at timestamp, line string"
SCAN_REPORTS = "record_id bigint, arrived_at timestamp, content string"
BATCH_LEDGER = (
    "stream_id bigint, batch_no bigint, run_day date, n_pulled bigint, n_sent bigint, "
    "last_offset bigint"
)
