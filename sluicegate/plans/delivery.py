"""Delivery tracking jobs: batches, acknowledgments, errors, outages and retries."""

from datetime import UTC, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicegate.functions.times import to_utc_date
from sluicegate.operators import (
    acks,
    backlog,
    batching,
    errors,
    gaps,
    latency,
    lineage,
    outages,
)
from sluicegate.operators import pulls as pull_reports
from sluicegate.operators.routing import requeue
from sluicegate.plans.inputs import resolve_output_dir, read_table, read_tables
from sluicegate.schemas import BATCH_LEDGER, MESSAGE_KEY, SECURITY_EVENTS
from sluicegate.session import materialize
from sluicegate.sinks.maintenance import extend_ledger
from sluicegate.sinks.sink import write_dead_letters
from sluicegate.sinks.tables import FolderTable


def _read_delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivery_log")


def _read_delivery_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "messages", "pulls", "delivery_log")


def batch_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's batches with their record count, byte size and last offset."""
    return batching.batch_offsets(read_table(spark, data_dir, "messages"))


def continue_batch_offsets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Backfill the batch ledger in ``runs`` incremental runs, each covering whole days."""
    messages = read_table(spark, data_dir, "messages")
    ledger = FolderTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/ledger"
    ).create(BATCH_LEDGER)
    arrived_at = F.col("arrived_at")
    date_range = messages.agg(
        to_utc_date(F.min(arrived_at)), to_utc_date(F.max(arrived_at))
    )
    first_day, last_day = date_range.first()
    if first_day is not None:
        backfill_start = datetime.combine(first_day, time(), UTC)
        n_days = (last_day - first_day).days + 1
        boundaries = [
            backfill_start + timedelta(n_days * run // runs) for run in range(runs + 1)
        ]
        for start, end in pairwise(boundaries):
            extend_ledger(
                messages.filter((arrived_at >= start) & (arrived_at < end)), ledger
            )
    return ledger.read()


def reconcile_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each send was acknowledged, rejected or timed out."""
    return acks.reconcile_acks(_read_delivery_log(spark, data_dir))


def delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate batches, records, bytes, last offset and ack latency by stream and outcome."""
    return latency.delivery_stats(_read_delivery_log(spark, data_dir))


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logged failure's root cause and whether its messages fail or are retried."""
    return errors.classify_errors(_read_delivery_log(spark, data_dir))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recurring errors by signature, with the number of affected streams."""
    return errors.error_signatures(_read_delivery_log(spark, data_dir))


def pending_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asynchronous error, if any, that each trigger reports."""
    return errors.pending_errors(_read_delivery_log(spark, data_dir))


def inflight_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's unacknowledged records after every send and ack."""
    return backlog.inflight_backlog(
        *read_tables(spark, data_dir, "delivery_log", "channels")
    )


def backpressure_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when a channel was at its limit of unacknowledged records."""
    return backlog.backpressure_periods(
        *read_tables(spark, data_dir, "delivery_log", "channels")
    )


def unconfirmed_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's sends beyond its last ack and the channel that replaced it."""
    return backlog.unconfirmed_sends(
        *read_tables(spark, data_dir, "delivery_log", "channels")
    )


def channel_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's root ancestor and the number of rebuilds between them."""
    return lineage.channel_lineage(read_table(spark, data_dir, "channels"))


def send_offset_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sends with non-contiguous offsets, which indicate lost or duplicated batches."""
    return gaps.send_offset_breaks(_read_delivery_log(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offsets missing from each archived topic partition."""
    return gaps.topic_offset_gaps(read_table(spark, data_dir, "topic_records"))


def outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when a stream could not reopen its channel, and the pulls rejected then."""
    return outages.outage_periods(
        *read_tables(spark, data_dir, "delivery_log", "pulls")
    )


def route_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's stream state, routing it to ``retry`` if the stream had no channel."""
    routed_df = outages.route_outages(
        *read_tables(spark, data_dir, "pulls", "delivery_log")
    )
    return routed_df.select(
        *MESSAGE_KEY, "batch_id", "lane_state", "state_since", "route", "reason"
    )


def route_pulled_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every pulled message in full to a table partitioned by route, and return the routes."""
    routed_df = pull_reports.route_pulls(*_read_delivery_tables(spark, data_dir))
    output_table = FolderTable(spark, f"{resolve_output_dir(spark, output_dir)}/routed")
    output_table.create(routed_df.schema, ["route"]).append(routed_df)
    return output_table.read().select(*MESSAGE_KEY, "batch_id", "route", "reason")


def route_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pulled messages and total bytes by route and reason."""
    return (
        pull_reports.route_pulls(*_read_delivery_tables(spark, data_dir))
        .groupBy("route", "reason")
        .agg(F.count("*").alias("n_messages"), F.sum("size_bytes").alias("n_bytes"))
    )


def requeue_retries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Requeue messages pending a retry, and dead-letter those that have exhausted their retries."""
    base_dir = resolve_output_dir(spark, output_dir)
    messages, pulls, delivery_log = _read_delivery_tables(spark, data_dir)
    pending_df = materialize(
        pull_reports.get_pending_retries(messages, pulls, delivery_log),
        "awaiting-retry",
    )
    retry_df, exhausted_df = requeue(pending_df, tried_at="pulled_at")

    queue = FolderTable(spark, f"{base_dir}/queue").create(messages.schema)
    queue.append(retry_df.select(messages.columns))
    dead_letters = FolderTable(spark, f"{base_dir}/dead_letters")
    write_dead_letters(exhausted_df, dead_letters)

    requeued_df = queue.read().selectExpr(
        "record_id",
        "attempt - 1 as attempt",
        "'again' as action",
        "attempt as next_attempt",
        "arrived_at as due_at",
    )
    dead_lettered_df = dead_letters.read().selectExpr(*MESSAGE_KEY, "reason as action")
    return requeued_df.unionByName(dead_lettered_df, allowMissingColumns=True)


def poison_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that caused a batch rejection, and count the valid ones rejected with them."""
    poison_df = pull_reports.poison_messages(
        *_read_delivery_tables(spark, data_dir), SECURITY_EVENTS
    )
    return poison_df.select(*MESSAGE_KEY, "batch_id", "reason", "n_sound", "sole_cause")


def late_ack_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records duplicated by retrying a batch that had in fact been delivered."""
    return pull_reports.find_duplicate_deliveries(
        *_read_delivery_tables(spark, data_dir)
    )


def end_to_end_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's latency from first arrival to first ack, including all retries."""
    return pull_reports.end_to_end_delay(*_read_delivery_tables(spark, data_dir))
