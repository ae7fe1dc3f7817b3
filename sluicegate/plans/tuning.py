"""Jobs for tuning sink settings: batch size, size limit, timeout and backpressure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sluicegate.operators import backlog, batching, latency, summaries
from sluicegate.operators.ordered import has_hot_key
from sluicegate.operators.validation import validate
from sluicegate.plans.inputs import read_table, read_tables
from sluicegate.schemas import SECURITY_EVENTS


def batch_size_collateral(
    spark: SparkSession, data_dir: str, batch_sizes: Sequence[int] = (10, 100, 500)
) -> DataFrame:
    """Count the valid messages that all-or-nothing batches of each size would lose."""
    messages = read_table(spark, data_dir, "messages")
    return batching.batch_size_losses(
        validate(messages, SECURITY_EVENTS),
        batch_sizes,
        has_hot_key(messages, "stream_id"),
    )


def size_limit_impact(
    spark: SparkSession,
    data_dir: str,
    limits: Sequence[int] = (1024, 1024**2, 5 * 1024**2),
) -> DataFrame:
    """Report what each size limit rejects and the largest batch it allows into memory."""
    return batching.size_limit_effects(read_table(spark, data_dir, "messages"), limits)


def approx_message_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message size percentiles for each producer."""
    return summaries.message_size_percentiles(read_table(spark, data_dir, "messages"))


def ack_timeout_impact(
    spark: SparkSession, data_dir: str, timeouts_s: Sequence[int] = (1, 5, 30, 60)
) -> DataFrame:
    """For each timeout, count the sends that would time out and the resulting duplicate records."""
    return latency.timeout_effects(
        read_table(spark, data_dir, "delivery_log"), timeouts_s
    )


def ack_latency_targets(
    spark: SparkSession,
    data_dir: str,
    p50_target_ms: int = 200,
    p95_target_ms: int = 500,
) -> DataFrame:
    """Compare each stream's daily ack latency with the p50 and p95 targets."""
    delivery_log = read_table(spark, data_dir, "delivery_log")
    return latency.daily_ack_latency(delivery_log, p50_target_ms, p95_target_ms)


def approx_ack_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ack latency percentiles across all streams."""
    return latency.estimated_ack_latency(read_table(spark, data_dir, "delivery_log"))


def ack_latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model ack latency as a function of a batch's record count and size in bytes."""
    return latency.fit_ack_latency(read_table(spark, data_dir, "delivery_log"))


def lane_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stream's total volume and peak per-second throughput."""
    return latency.throughput_by_lane(read_table(spark, data_dir, "delivery_log"))


def queue_depth_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily peak depth of each stream's input queue."""
    return backlog.queue_depth_peaks(*read_tables(spark, data_dir, "messages", "pulls"))
