"""Read-only jobs that preview how the sink would process its input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicegate.operators import lane_settings, screening, validation
from sluicegate.operators.conversion import convert_to_json
from sluicegate.plans.inputs import read_table
from sluicegate.schemas import MESSAGE_KEY, SCAN_FINDINGS
from sluicegate.sources import syslog
from sluicegate.sources.broker import as_kafka_records, from_kafka_records


def screen_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's size and shape check results and its rejection reason, if any."""
    messages = read_table(spark, data_dir, "messages")
    flagged_df = screening.json_shape_gate(screening.size_guard(messages))
    accepted_df, rejected_df = screening.screen(flagged_df)
    return accepted_df.unionByName(rejected_df).select(
        *MESSAGE_KEY, "size_bytes", "oversize", "json_shaped", "reason"
    )


def decode_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each message is valid UTF-8, with the length and hash of its decoded text."""
    decoded_df = screening.decode_utf8(read_table(spark, data_dir, "messages"))
    return decoded_df.selectExpr(
        *MESSAGE_KEY,
        "valid_utf8",
        "bigint(length(text)) as n_chars",
        "sha2(text, 256) as text_sha256",
    ).distinct()


def check_json_syntax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stream's messages that pass screening, and how many of those are malformed JSON."""
    accepted_df, _ = screening.screen(read_table(spark, data_dir, "messages"))
    return (
        validation.json_wellformed(accepted_df)
        .groupBy("stream_id")
        .agg(
            F.count("*").alias("n_accepted"),
            F.expr("count_if(not wellformed) as n_malformed"),
        )
    )


def schema_check_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan report's first error against the findings schema, and the invalid fields."""
    reports = read_table(spark, data_dir, "scan_reports")
    return validation.validate(reports, SCAN_FINDINGS).select(
        "record_id", "reason", "bad_fields"
    )


def topic_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the topic archive to queue messages, with attributes as key and value arrays."""
    records = as_kafka_records(read_table(spark, data_dir, "topic_records"))
    return from_kafka_records(records).selectExpr(
        "record_id as message_id",
        "stream_id as lane",
        "arrived_at",
        "attempt",
        "content",
        "map_keys(attributes) as attribute_keys",
        "map_values(attributes) as attribute_values",
    )


def parse_syslog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the format and parsed fields of each syslog line."""
    parsed_df = syslog.parse_syslog(read_table(spark, data_dir, "syslog_lines"))
    return parsed_df.select("line_id", "format", "facility", "level", *syslog.FIELDS)


def rows_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the event table as JSON messages that round-trip through the sink unchanged."""
    messages = convert_to_json(read_table(spark, data_dir, "security_events"))
    return screening.size_guard(messages).select("content", "size_bytes")


def check_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stream's settings into numbers, and list the names of any invalid settings."""
    raw_settings = read_table(spark, data_dir, "stream_settings")
    return lane_settings.check_settings(raw_settings).drop("target")
