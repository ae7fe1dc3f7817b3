"""Trace individual messages through their pulls and the batches they were sent in."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicegate.functions.times import MICROS_PER_MILLI, micros_between
from sluicegate.operators.acks import (
    BATCH_KEY,
    get_first_batch_sends,
    send_failure_reason,
    with_acks,
    with_first_response,
)
from sluicegate.operators.joins import lookup_join
from sluicegate.operators.outages import route_outages
from sluicegate.operators.redelivery import deduplicate_messages
from sluicegate.operators.routing import with_route
from sluicegate.operators.screening import with_screen_reason
from sluicegate.operators.validation import validate
from sluicegate.outcomes import RECORD_ERROR_REASONS, RETRY_REASONS, Reason, Route
from sluicegate.schemas import MESSAGE_KEY
from sluicegate.session import materialize
from sluicegate.settings import DEFAULT_SETTINGS, IngestSettings


def _pull_outcomes(
    pulls_df: DataFrame, log_df: DataFrame, settings: IngestSettings
) -> DataFrame:
    """Derive each pull's ``lane_reason`` and ``batch_reason`` from the delivery log alone."""
    batches_df = with_first_response(get_first_batch_sends(log_df), log_df).select(
        *BATCH_KEY,
        "sent_at",
        send_failure_reason(settings.ack_timeout_ms).alias("batch_reason"),
    )
    is_unsent = F.col("sent_at").isNull()
    return lookup_join(route_outages(pulls_df, log_df), batches_df, BATCH_KEY).select(
        *MESSAGE_KEY,
        "batch_id",
        "pulled_at",
        F.col("stream_id").alias("pulled_by"),
        F.col("reason").alias("lane_reason"),
        F.when(is_unsent, Reason.TRANSIENT)
        .otherwise(F.col("batch_reason"))
        .alias("batch_reason"),
    )


def _resolve_route(pulled_df: DataFrame) -> DataFrame:
    """Route by the first non-null reason: lane outage, then screening, then batch response."""
    resolved_df = pulled_df.withColumn(
        "reason", F.coalesce("lane_reason", "reason", "batch_reason")
    )
    return with_route(resolved_df.drop("lane_reason", "batch_reason"))


def route_pulls(
    messages_df: DataFrame,
    pulls_df: DataFrame,
    log_df: DataFrame,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return deduplicated pulled messages with ``batch_id``, ``pulled_at``, route and reason added.

    Screening runs before the shuffle, so content is only shuffled if the caller selects it.
    """
    screened_df = deduplicate_messages(
        with_screen_reason(messages_df, settings.max_bytes)
    )
    outcomes_df = _pull_outcomes(pulls_df, log_df, settings).drop("pulled_by")
    return _resolve_route(screened_df.join(outcomes_df, list(MESSAGE_KEY)))


def get_pending_retries(
    messages_df: DataFrame,
    pulls_df: DataFrame,
    log_df: DataFrame,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return messages whose latest attempt was pulled (by lane ``pulled_by``) and needs a retry."""
    latest_attempts_df = messages_df.groupBy("record_id").agg(
        F.max("attempt").alias("attempt")
    )
    candidates_df = (
        _pull_outcomes(pulls_df, log_df, settings)
        .filter(F.coalesce("lane_reason", "batch_reason").isin(*RETRY_REASONS))
        .join(latest_attempts_df, list(MESSAGE_KEY), "left_semi")
    )
    # Materialize the small candidate set so the optimizer knows its size and can filter messages
    # during the scan instead of shuffling all content for the join.
    pulled_df = messages_df.join(
        materialize(candidates_df, "retry-suspects"), list(MESSAGE_KEY)
    )
    routed_df = _resolve_route(
        deduplicate_messages(with_screen_reason(pulled_df, settings.max_bytes))
    )
    return routed_df.filter(F.col("route") == Route.RETRY)


def _screened_ids(messages_df: DataFrame, settings: IngestSettings) -> DataFrame:
    """Return each message's arrival time and ``sent`` flag, grouped by the downstream join key."""
    return (
        with_screen_reason(messages_df, settings.max_bytes)
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.expr("every(reason is null) as sent"),
        )
    )


def find_duplicate_deliveries(
    messages_df: DataFrame,
    pulls_df: DataFrame,
    log_df: DataFrame,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return records delivered to the table more than once, with the number of late acks for each.

    A pull counts as delivered if it passes screening and its send either requires no ack or is
    acknowledged, even after the timeout.
    """
    delivered_batches_df = (
        with_acks(get_first_batch_sends(log_df), log_df)
        .filter("offset_id is null or acked_at is not null")
        .select(*BATCH_KEY, "ack_us")
    )
    sent_df = _screened_ids(messages_df, settings).filter("sent")
    is_late_ack = F.col("ack_us") > settings.ack_timeout_ms * MICROS_PER_MILLI
    return (
        lookup_join(pulls_df, delivered_batches_df, BATCH_KEY, "inner")
        .join(sent_df, list(MESSAGE_KEY))
        .groupBy("record_id")
        .agg(
            F.count("*").alias("n_landed"),
            F.min("attempt").alias("first_attempt"),
            F.max("attempt").alias("last_attempt"),
            F.count_if(is_late_ack).alias("n_late"),
        )
        .filter("n_landed > 1")
    )


def end_to_end_delay(
    messages_df: DataFrame,
    pulls_df: DataFrame,
    log_df: DataFrame,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each record's latency from its first arrival to its first pull and first ack."""
    batch_acks_df = with_acks(get_first_batch_sends(log_df), log_df).select(
        *BATCH_KEY, "acked_at"
    )
    pull_acks_df = lookup_join(pulls_df, batch_acks_df, BATCH_KEY).select(
        *MESSAGE_KEY, "pulled_at", "acked_at"
    )
    first_arrival = F.col("first_arrived_at")
    return (
        _screened_ids(messages_df, settings)
        .join(pull_acks_df, list(MESSAGE_KEY), "left")
        .groupBy("record_id")
        .agg(
            F.min("arrived_at").alias("first_arrived_at"),
            F.count("*").alias("n_attempts"),
            F.count("pulled_at").alias("n_pulls"),
            F.min("pulled_at").alias("first_pulled_at"),
            F.expr("min(case when sent then acked_at end) as confirmed_at"),
        )
        .select(
            "record_id",
            "first_arrived_at",
            "n_attempts",
            "n_pulls",
            micros_between(first_arrival, F.col("first_pulled_at")).alias(
                "queue_wait_us"
            ),
            "confirmed_at",
            micros_between(first_arrival, F.col("confirmed_at")).alias("total_us"),
        )
    )


def poison_messages(
    messages_df: DataFrame,
    pulls_df: DataFrame,
    log_df: DataFrame,
    schema: StructType,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return invalid records in rejected batches, with the count of valid records lost per batch."""
    rejected_batches_df = with_first_response(
        get_first_batch_sends(log_df), log_df
    ).filter(F.col("answer_reason") == Reason.NON_RETRIABLE)
    rejected_pulls_df = lookup_join(
        pulls_df, rejected_batches_df.select(*BATCH_KEY), BATCH_KEY, "inner"
    )
    validated_df = validate(messages_df, schema, settings).select(
        *MESSAGE_KEY, "reason"
    )
    batch_records_df = validated_df.join(rejected_pulls_df, list(MESSAGE_KEY)).select(
        *MESSAGE_KEY, *BATCH_KEY, "reason"
    )
    batch_records_df = materialize(batch_records_df.distinct(), "refused-batches")
    is_invalid = F.col("reason").isin(*RECORD_ERROR_REASONS)
    batch_stats_df = batch_records_df.groupBy(*BATCH_KEY).agg(
        F.expr("count_if(reason is null) as n_sound"),
        (F.count_if(is_invalid) == 1).alias("sole_cause"),
    )
    return lookup_join(
        batch_records_df.filter(is_invalid), batch_stats_df, BATCH_KEY
    ).drop("stream_id")
