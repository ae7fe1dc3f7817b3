"""Match the sends in a delivery log with their responses.

A send's responses are the ``ack`` and ``error`` rows with the same stream, channel and offset. They
are aggregated to one row per offset before the join, so duplicate responses never fan out a send.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicegate.functions.causes import is_non_retriable, root_cause
from sluicegate.functions.times import MICROS_PER_MILLI, micros_between
from sluicegate.operators.joins import lookup_join
from sluicegate.operators.routing import with_route
from sluicegate.outcomes import LogKind, Reason
from sluicegate.settings import DEFAULT_SETTINGS, IngestSettings

OFFSET_KEY = ("stream_id", "channel_id", "offset_id")
BATCH_KEY = ("stream_id", "batch_id")


def get_distinct_sends(log: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated sends with ``stream_id``, ``seq``, ``sent_at`` and ``columns``."""
    sends = log.filter(F.col("kind") == LogKind.SEND).withColumnRenamed(
        "logged_at", "sent_at"
    )
    return sends.select("stream_id", "seq", "sent_at", *columns).distinct()


def get_first_batch_sends(log: DataFrame) -> DataFrame:
    """Return one send per batch, keeping the first if the batch was logged more than once."""
    send = F.struct(F.col("logged_at").alias("sent_at"), "channel_id", "offset_id")
    return (
        log.filter(F.col("kind") == LogKind.SEND)
        .groupBy(*BATCH_KEY)
        .agg(F.min_by(send, "seq").alias("send"))
        .select(*BATCH_KEY, "send.*")
    )


def with_acks(sends: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``acked_at``, the send's earliest ack even if late, and ``ack_us``, its latency."""
    acks = (
        log.filter(F.col("kind") == LogKind.ACK)
        .groupBy(*OFFSET_KEY)
        .agg(F.min("logged_at").alias("acked_at"))
    )
    return lookup_join(sends, acks, OFFSET_KEY).withColumn(
        "ack_us", _micros_since_send("acked_at")
    )


def with_first_response(sends: DataFrame, log: DataFrame) -> DataFrame:
    """Add the columns of :func:`with_acks`, plus the latency and outcome of the first response.

    ``answer_us`` is the latency of the first response, or null if there is none. ``answer_reason``
    is null for an ack, and ``non_retriable`` or ``transient`` for an error.
    """
    is_ack = F.col("kind") == LogKind.ACK
    reason = (
        F.when(is_ack, None)
        .when(is_non_retriable(root_cause(F.col("causes"))), Reason.NON_RETRIABLE)
        .otherwise(Reason.TRANSIENT)
    )
    responses = (
        log.filter(F.col("kind").isin(LogKind.ACK, LogKind.ERROR))
        .select(*OFFSET_KEY, "logged_at", "seq", reason.alias("reason"))
        .groupBy(*OFFSET_KEY)
        .agg(
            F.expr("min(case when reason is null then logged_at end) as acked_at"),
            F.expr("min(struct(logged_at, seq, reason)) as first_answer"),
        )
    )
    return (
        lookup_join(sends, responses, OFFSET_KEY)
        .withColumns(
            {
                "ack_us": _micros_since_send("acked_at"),
                "answer_us": _micros_since_send("first_answer.logged_at"),
                "answer_reason": F.col("first_answer.reason"),
            }
        )
        .drop("first_answer")
    )


def _micros_since_send(timestamp_col: str) -> Column:
    return micros_between(F.col("sent_at"), F.col(timestamp_col))


def send_failure_reason(timeout_ms: int) -> Column:
    """Return a send's failure reason based on its first response, or null if it succeeded.

    A send without an offset expects no response. The timeout is inclusive.
    """
    return (
        F.when(F.col("offset_id").isNull(), None)
        .when(
            F.col("answer_us") <= timeout_ms * MICROS_PER_MILLI, F.col("answer_reason")
        )
        .otherwise(Reason.ACK_TIMEOUT)
    )


def reconcile_acks(
    log: DataFrame, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each send as acknowledged, rejected or timed out.

    A timeout does not cancel the send, so ``late_ack`` flags sends acknowledged after the timeout.
    """
    with_responses = with_first_response(
        get_distinct_sends(log, "batch_id", "channel_id", "offset_id"), log
    )
    is_late = F.col("ack_us") > settings.ack_timeout_ms * MICROS_PER_MILLI
    classified = with_responses.withColumns(
        {
            "reason": send_failure_reason(settings.ack_timeout_ms),
            "late_ack": is_late.eqNullSafe(True),
        }
    )
    return with_route(classified).select(
        "stream_id", "seq", "batch_id", "route", "reason", "ack_us", "late_ack"
    )
