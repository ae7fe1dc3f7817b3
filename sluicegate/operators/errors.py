"""Analyze delivery log errors: their root causes, their routing and when they are reported."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicegate.functions.causes import (
    NON_RETRIABLE_CLASSES,
    WRAPPER_CLASSES,
    format_background_error,
    is_non_retriable,
    root_cause,
    count_leading_wrappers,
)
from sluicegate.operators.ordered import (
    has_hot_key,
    previous_non_null,
    with_running_aggregates,
)
from sluicegate.outcomes import LogKind, Route
from sluicegate.schemas import LOG_KEY


def classify_errors(
    log: DataFrame,
    non_retriable: Sequence[str] = NON_RETRIABLE_CLASSES,
    wrappers: Sequence[str] = WRAPPER_CLASSES,
) -> DataFrame:
    """Return the root cause of each failed send or reconnect, and the route for its messages.

    Only a send with a non-retriable root cause is routed to failure. A failed reconnect is always
    retried, because its messages were never processed.
    """
    root = F.col("root")
    is_permanent_failure = (F.col("kind") == LogKind.ERROR) & is_non_retriable(
        root, non_retriable
    )
    return (
        log.filter(F.col("kind").isin(LogKind.ERROR, LogKind.DOWN))
        .withColumn("n_wrappers", count_leading_wrappers(F.col("causes"), wrappers))
        .withColumn("root", F.get("causes", "n_wrappers"))
        .select(
            *LOG_KEY,
            "kind",
            "n_wrappers",
            root["error_class"].alias("root_class"),
            root["message"].alias("root_message"),
            F.when(is_permanent_failure, Route.FAILURE)
            .otherwise(Route.RETRY)
            .alias("route"),
        )
        .distinct()
    )


def error_signatures(log: DataFrame) -> DataFrame:
    """Group errors by kind, root cause class and message, with numbers in the message masked."""
    root = F.col("root")
    return (
        log.filter(F.col("kind").isin(LogKind.ERROR, LogKind.ASYNC_ERROR, LogKind.DOWN))
        .withColumn("root", root_cause(F.col("causes")))
        .select(
            *LOG_KEY,
            "logged_at",
            "kind",
            root["error_class"].alias("root_class"),
            F.regexp_replace(root["message"], "[0-9]+", "#").alias("signature"),
        )
        .distinct()
        .groupBy("kind", "root_class", "signature")
        .agg(
            F.count("*").alias("n_errors"),
            F.count_distinct("stream_id").alias("n_lanes"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )


def get_error_events(log: DataFrame) -> DataFrame:
    """Return the events that set, clear or report a stream's pending background error.

    ``error`` holds the message for ``async_error`` rows and is null for all others.
    """
    kind = F.col("kind")
    error_message = format_background_error(F.col("offset_id"), F.col("causes"))
    return log.filter(
        kind.isin(LogKind.OPEN, LogKind.ACK, LogKind.ASYNC_ERROR, LogKind.TRIGGER)
    ).select(
        *LOG_KEY,
        "logged_at",
        (kind == LogKind.TRIGGER).alias("is_trigger"),
        F.when(kind == LogKind.ASYNC_ERROR, error_message).alias("error"),
    )


def pending_errors_at_triggers(events: DataFrame, split: bool) -> DataFrame:
    """Return each trigger in the deduplicated ``events`` with the error pending when it fires.

    Every event replaces or clears the pending error, so only the event just before a trigger matters.
    """
    previous_event = {"before": previous_non_null(F.struct("seq", "error"))}
    return (
        with_running_aggregates(
            events, ["stream_id"], ["seq"], previous_event, split=split
        )
        .filter("is_trigger")
        .selectExpr(
            *LOG_KEY,
            "logged_at",
            "before.error as surfaced_error",
            "case when before.error is not null then before.seq end as error_seq",
        )
    )


def pending_errors(log: DataFrame) -> DataFrame:
    """Return the background error, if any, that each trigger reports.

    Only the latest error is kept. Any ack or open event clears it, and it is reported at most once.
    """
    events = get_error_events(log).distinct()
    return pending_errors_at_triggers(events, has_hot_key(log, "stream_id")).drop(
        "logged_at"
    )
