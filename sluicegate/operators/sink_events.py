"""Build delivery log events for a single sink run."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicegate.operators.joins import lookup_join
from sluicegate.operators.ordered import running_sum, with_running_aggregates
from sluicegate.outcomes import LogKind
from sluicegate.receipts import WAS_SENT_PREDICATE, PullReport
from sluicegate.schemas import CAUSES


def build_sink_events(
    routed_df: DataFrame, previous_log: DataFrame, report: PullReport, split: bool
) -> DataFrame:
    """Return the delivery log rows for batched messages submitted in a single write.

    Each stream opens a new channel. Every batch gets a ``trigger`` event, and batches with a valid
    message also get a ``send`` and an ``ack`` or ``error``. If the target was unavailable, each
    batch gets a ``trigger`` and a ``down`` instead. Sequence numbers and batch ids continue from
    ``previous_log``.
    """
    was_sent = F.expr(WAS_SENT_PREDICATE)
    is_target_up = F.lit(report.answer != LogKind.DOWN)
    event_kinds = [LogKind.OPEN, LogKind.TRIGGER, LogKind.SEND, report.answer]
    batch_stats = routed_df.groupBy("stream_id", "batch_no").agg(
        F.count("*").alias("n_pulled"),
        F.count_if(was_sent).alias("n_sent"),
        F.sum(F.when(was_sent, F.col("size_bytes"))).alias("sent_bytes"),
    )
    offset_aggs = {"sent_so_far": running_sum(F.col("n_sent"))}
    batch_offsets = with_running_aggregates(
        batch_stats, ["stream_id"], ["batch_no"], offset_aggs, split=split
    )
    high_water_marks = previous_log.groupBy("stream_id").agg(
        F.max("seq").alias("last_seq"), F.max("batch_id").alias("last_batch_id")
    )
    candidate_events = (
        lookup_join(batch_offsets, high_water_marks, ["stream_id"])
        .withColumn("open_seq", F.coalesce("last_seq", F.lit(0)) + 1)
        .select("*", F.posexplode(F.lit(event_kinds)).alias("step", "kind"))
    )
    kind = F.col("kind")
    is_transfer = kind.isin(LogKind.SEND, LogKind.ACK, LogKind.ERROR)
    should_emit = (
        F.when(kind == LogKind.OPEN, is_target_up & (F.col("batch_no") == 0))
        .when(is_transfer, F.col("n_sent") > 0)
        .otherwise(True)
    )
    batch_id = F.expr("coalesce(last_batch_id, -1) + 1 + batch_no")
    causes = F.from_json(F.lit(json.dumps(report.causes)), CAUSES)
    return candidate_events.filter(should_emit).select(
        "stream_id",
        F.expr("open_seq + 3 * batch_no + step as seq"),
        F.when(kind == report.answer, report.answered_at)
        .when(kind == LogKind.SEND, report.sent_at)
        .otherwise(report.pulled_at)
        .alias("logged_at"),
        "kind",
        F.when(kind != LogKind.OPEN, batch_id).alias("batch_id"),
        F.when(is_target_up, F.xxhash64("stream_id", "open_seq")).alias("channel_id"),
        F.when(is_transfer, F.col("sent_so_far") - 1).alias("offset_id"),
        F.when(kind == LogKind.TRIGGER, F.col("n_pulled"))
        .when(kind == LogKind.SEND, F.col("n_sent"))
        .alias("n_records"),
        F.when(kind == LogKind.SEND, F.col("sent_bytes")).alias("n_bytes"),
        F.when(kind.isin(LogKind.ERROR, LogKind.DOWN), causes).alias("causes"),
    )
