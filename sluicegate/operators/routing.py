"""Success, failure and retry routing, plus requeuing. Content and attributes are never changed."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicegate.functions.times import add_millis
from sluicegate.outcomes import RETRY_REASONS, Reason, Route
from sluicegate.settings import DEFAULT_RETRY, RetryPolicy


class RoutedMessages(NamedTuple):
    """Messages split by route. Each input row appears in exactly one DataFrame."""

    success: DataFrame
    failure: DataFrame
    retry: DataFrame


def with_route(messages_df: DataFrame) -> DataFrame:
    """Add a ``route`` column derived from ``reason``, preserving any existing non-null route."""
    reason = F.col("reason")
    derived_route = (
        F.when(reason.isNull(), Route.SUCCESS)
        .when(reason.isin(*RETRY_REASONS), Route.RETRY)
        .otherwise(Route.FAILURE)
    )
    existing_route_cols = ["route"] if "route" in messages_df.columns else []
    return messages_df.withColumn(
        "route", F.coalesce(*existing_route_cols, derived_route)
    )


def route(messages_df: DataFrame) -> RoutedMessages:
    """Split messages with a ``reason`` column into success, failure and retry DataFrames."""
    routed_df = with_route(messages_df)
    return RoutedMessages(
        *(routed_df.filter(F.col("route") == name) for name in RoutedMessages._fields)
    )


def requeue(
    routed_df: DataFrame,
    policy: RetryPolicy = DEFAULT_RETRY,
    tried_at: str = "arrived_at",
) -> tuple[DataFrame, DataFrame]:
    """Split the messages routed to ``retry`` into ``(requeued, exhausted)``.

    Requeued messages have ``attempt`` incremented and ``arrived_at`` set to their due time, which
    is the ``tried_at`` column plus the backoff. Exhausted messages have reached the maximum number
    of attempts and are routed to ``failure``.
    """
    retry_df = routed_df.filter(F.col("route") == Route.RETRY)
    is_exhausted = (
        F.lit(False)
        if policy.max_attempts is None
        else F.col("attempt") >= policy.max_attempts
    )
    due_at = add_millis(F.col(tried_at), policy.backoff_ms)
    requeued_df = retry_df.filter(~is_exhausted).withColumns(
        {"attempt": F.col("attempt") + 1, "arrived_at": due_at}
    )
    exhausted_df = retry_df.filter(is_exhausted).withColumns(
        {"route": F.lit(Route.FAILURE), "reason": F.lit(Reason.RETRIES_EXHAUSTED)}
    )
    return requeued_df.drop("route", "reason"), exhausted_df
