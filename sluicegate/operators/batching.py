"""Assign each stream's messages to batches, and derive batch-level outcomes and metrics.

Batches are assigned in arrival order before screening, so rejected messages count toward the batch
size. Only ids, timestamps and sizes are sorted; content is projected away before the first shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicegate.functions.arithmetic import integer_divide
from sluicegate.functions.content import content_size
from sluicegate.functions.times import to_utc_date
from sluicegate.operators.joins import lookup_join
from sluicegate.operators.ordered import (
    has_hot_key,
    running_count,
    running_sum,
    with_running_aggregates,
)
from sluicegate.operators.redelivery import deduplicate_messages, repartition_for_dedup
from sluicegate.operators.screening import with_screen_reason
from sluicegate.outcomes import RECORD_ERROR_REASONS, Reason
from sluicegate.schemas import MESSAGE_KEY
from sluicegate.settings import DEFAULT_SETTINGS, IngestSettings

ARRIVAL_ORDER = ("arrived_at", *MESSAGE_KEY)


def assign_queue_positions(
    messages: DataFrame,
    *extra_cols: str | Column,
    split: bool,
    lane: Sequence[str] = ("stream_id",)
) -> DataFrame:
    """Return each message's keys, ``extra_cols`` and 1-based ``position`` per ``lane`` partition."""
    projected = messages.select(*lane, *ARRIVAL_ORDER, *extra_cols).distinct()
    return with_running_aggregates(
        projected, lane, ARRIVAL_ORDER, {"position": running_count()}, split=split
    )


def batch_number(batch_size: int) -> Column:
    """Return the 0-based batch number for the ``position`` column."""
    return integer_divide(F.col("position") - 1, batch_size)


def assign_batches(
    messages: DataFrame, batch_size: int = DEFAULT_SETTINGS.batch_size
) -> DataFrame:
    """Deduplicate messages and add ``batch_no``, using per-stream batches of ``batch_size``."""
    positions = assign_queue_positions(
        messages, split=has_hot_key(messages, "stream_id")
    )
    batch_numbers = positions.select(
        *MESSAGE_KEY, batch_number(batch_size).alias("batch_no")
    )
    return deduplicate_messages(repartition_for_dedup(messages, *MESSAGE_KEY)).join(
        batch_numbers, list(MESSAGE_KEY)
    )


def batch_verdict(batched: DataFrame) -> DataFrame:
    """Make batches atomic: if the table rejects one record, the batch's valid records fail too.

    Expects ``stream_id``, ``batch_no`` and ``reason`` columns. A message rejected during screening
    was never sent, so it does not fail its batch and keeps its own reason.
    """
    batch_window = Window.partitionBy("stream_id", "batch_no")
    has_record_error = F.max(F.col("reason").isin(*RECORD_ERROR_REASONS)).over(
        batch_window
    )
    batch_reason = F.when(has_record_error, Reason.BATCH_REJECTED)
    return batched.withColumn("reason", F.coalesce("reason", batch_reason))


def batch_offsets(
    messages: DataFrame, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per batch with its counts, bytes sent and the offset of its last sent record.

    Offsets number a stream's sent messages from 0. A batch containing only rejected messages has a
    null offset.
    """
    screened = with_screen_reason(messages, settings.max_bytes)
    projected = screened.select(
        "stream_id",
        *ARRIVAL_ORDER,
        "size_bytes",
        F.col("reason").isNull().alias("sent")
    ).distinct()
    is_sent = F.col("sent")
    counters = {"position": running_count(), "sent_so_far": running_sum(is_sent)}
    split = has_hot_key(messages, "stream_id")
    return (
        with_running_aggregates(
            projected, ["stream_id"], ARRIVAL_ORDER, counters, split=split
        )
        .groupBy("stream_id", batch_number(settings.batch_size).alias("batch_no"))
        .agg(
            F.count("*").alias("n_pulled"),
            F.count_if(is_sent).alias("n_sent"),
            F.sum(F.when(is_sent, F.col("size_bytes")).otherwise(0)).alias(
                "sent_bytes"
            ),
            F.max(F.when(is_sent, F.col("sent_so_far") - 1)).alias("last_offset"),
            F.max("arrived_at").alias("sent_at"),
        )
    )


def build_ledger_entries(
    messages: DataFrame, ledger: DataFrame, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build new ``ledger`` entries for ``messages``, numbered after each stream's last entry.

    Messages are batched per stream and UTC day: no batch spans two days, and days already in the
    ledger for a stream are skipped.
    """
    split = has_hot_key(messages, "stream_id")
    delivery_key = ["stream_id", "run_day"]
    screened = with_screen_reason(messages, settings.max_bytes).withColumns(
        {"run_day": to_utc_date(F.col("arrived_at")), "sent": F.col("reason").isNull()}
    )
    batches = (
        assign_queue_positions(screened, "sent", split=split, lane=delivery_key)
        .groupBy(*delivery_key, batch_number(settings.batch_size).alias("batch_of_day"))
        .agg(F.count("*").alias("n_pulled"), F.count_if("sent").alias("n_sent"))
        .join(ledger.select(*delivery_key).distinct(), delivery_key, "left_anti")
    )
    counters = {
        "n_new_batches": running_count(),
        "n_new_sent": running_sum(F.col("n_sent")),
    }
    numbered = with_running_aggregates(
        batches, ["stream_id"], ["run_day", "batch_of_day"], counters, split=split
    )
    high_water_marks = ledger.groupBy("stream_id").agg(
        F.max("batch_no").alias("head_batch"), F.max("last_offset").alias("head_offset")
    )
    return lookup_join(numbered, high_water_marks, ["stream_id"]).selectExpr(
        "stream_id",
        "coalesce(head_batch, -1) + n_new_batches as batch_no",
        "run_day",
        "n_pulled",
        "n_sent",
        "case when n_sent > 0 then coalesce(head_offset, -1) + n_new_sent end as last_offset",
    )


def batch_size_losses(
    validated: DataFrame, batch_sizes: Sequence[int], split: bool
) -> DataFrame:
    """Count the valid messages that atomic batches would lose, per stream and batch size.

    Expects messages with a ``reason`` column. Each stream is sorted once for all batch sizes.
    """
    reason = F.col("reason")
    positions = assign_queue_positions(
        validated,
        reason.isNull().alias("sound"),
        reason.isin(*RECORD_ERROR_REASONS).eqNullSafe(True).alias("refused"),
        split=split,
    )
    batch_assignments = [
        F.struct(F.lit(size).alias("batch_size"), batch_number(size).alias("batch_no"))
        for size in batch_sizes
    ]
    return (
        positions.select(
            "stream_id", "sound", "refused", F.inline(F.array(*batch_assignments))
        )
        .groupBy("stream_id", "batch_size", "batch_no")
        .agg(F.max("refused").alias("failed"), F.count_if("sound").alias("n_sound"))
        .groupBy("stream_id", "batch_size")
        .agg(
            F.count("*").alias("n_batches"),
            F.count_if("failed").alias("n_failed_batches"),
            F.expr("sum(if(failed, n_sound, 0)) as n_sound_lost"),
            F.expr("sum(if(failed, 0, n_sound)) as n_stored"),
        )
    )


def size_limit_effects(
    messages: DataFrame,
    limits: Sequence[int],
    batch_size: int = DEFAULT_SETTINGS.batch_size,
) -> DataFrame:
    """Report oversize messages and the largest resulting batch, per stream and size limit."""
    positions = assign_queue_positions(
        messages,
        content_size(F.col("content")).alias("size_bytes"),
        split=has_hot_key(messages, "stream_id"),
    )
    return (
        positions.withColumn(
            "max_bytes", F.explode(F.lit(list(limits)).cast("array<bigint>"))
        )
        .groupBy("stream_id", "max_bytes", batch_number(batch_size).alias("batch_no"))
        .agg(
            F.expr("count_if(size_bytes > max_bytes) as n_oversize"),
            F.expr("sum(if(size_bytes > max_bytes, size_bytes, 0)) as oversize_bytes"),
            F.expr("sum(if(size_bytes > max_bytes, 0, size_bytes)) as batch_bytes"),
        )
        .groupBy("stream_id", "max_bytes")
        .agg(
            F.sum("n_oversize").alias("n_oversize"),
            F.sum("oversize_bytes").alias("oversize_bytes"),
            F.max("batch_bytes").alias("peak_batch_bytes"),
            F.expr("max_by(batch_no, struct(batch_bytes, -batch_no)) as peak_batch_no"),
        )
    )
