"""Diagnostic jobs that profile producer messages to find the root cause of a problem."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicegate.operators import producers, summaries
from sluicegate.operators.validation import to_rows
from sluicegate.plans.inputs import resolve_output_dir, read_table
from sluicegate.schemas import SECURITY_EVENTS
from sluicegate.sinks.tables import FolderTable


def reject_rates_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily reject rate for each producer release."""
    return producers.reject_rates(
        read_table(spark, data_dir, "messages"), SECURITY_EVENTS
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that producers send but that are missing from the event table schema."""
    return producers.schema_drift(
        read_table(spark, data_dir, "messages"), SECURITY_EVENTS
    )


def profile_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types observed in messages."""
    return producers.field_profile(read_table(spark, data_dir, "messages"))


def mime_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared media types with the types detected from the content."""
    return producers.media_type_audit(read_table(spark, data_dir, "messages"))


def event_time_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event arrival lag and the number of event dates that each day's appends touch."""
    messages = read_table(spark, data_dir, "messages")
    return producers.event_time_lag(messages, SECURITY_EVENTS, "event_time")


def frequent_assets(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Return the assets that account for at least ``share`` of valid events, with their counts."""
    events = to_rows(read_table(spark, data_dir, "messages"), SECURITY_EVENTS)
    heavy_hitters = summaries.frequent_values(events, F.col("asset_id"), share)
    return heavy_hitters.toDF("asset_id", "approx_events", "n_total")


def approx_distinct_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate the cumulative distinct record count."""
    daily_sketches = summaries.daily_record_sketches(
        read_table(spark, data_dir, "messages")
    )
    sketch_table = FolderTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/daily_summaries"
    )
    sketch_table.create(daily_sketches.schema).append(daily_sketches)
    return summaries.distinct_records_to_date(sketch_table.read())
