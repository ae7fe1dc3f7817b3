"""Audits that detect gaps and overlaps in offset sequences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicegate.operators.acks import get_distinct_sends
from sluicegate.operators.backlog import CHANNEL_KEY
from sluicegate.operators.ordered import (
    has_hot_key,
    previous_non_null,
    with_running_aggregates,
)


def send_offset_breaks(log_df: DataFrame) -> DataFrame:
    """Return sends whose offset differs from the channel's previous offset plus their record count.

    ``n_unaccounted`` is positive when the log is missing records and negative when offsets overlap.
    """
    sends_df = get_distinct_sends(
        log_df, "channel_id", "offset_id", "n_records"
    ).dropna(subset=["channel_id", "offset_id"])
    lag_aggs = {"offset_before": previous_non_null(F.col("offset_id"))}
    return (
        with_running_aggregates(
            sends_df,
            CHANNEL_KEY,
            ["seq"],
            lag_aggs,
            split=has_hot_key(log_df, *CHANNEL_KEY),
        )
        .selectExpr(
            "stream_id",
            "seq",
            "channel_id",
            "offset_id",
            "coalesce(offset_before, -1) + n_records as expected_offset",
        )
        .withColumn("n_unaccounted", F.expr("offset_id - expected_offset"))
        .filter("n_unaccounted != 0")
    )


def topic_offset_gaps(records_df: DataFrame) -> DataFrame:
    """Return the offset ranges missing between the archived records of each topic partition."""
    partition_keys = ["topic", "partition_no"]
    offsets_df = records_df.select(
        *partition_keys, "offset_no", "produced_at"
    ).distinct()
    lag_aggs = {
        "offset_before": previous_non_null(F.col("offset_no")),
        "before_at": previous_non_null(F.col("produced_at")),
    }
    return (
        with_running_aggregates(
            offsets_df,
            partition_keys,
            ["offset_no"],
            lag_aggs,
            split=has_hot_key(records_df, *partition_keys),
        )
        .filter("offset_no > offset_before + 1")
        .selectExpr(
            *partition_keys,
            "offset_before + 1 as first_missing",
            "offset_no - 1 as last_missing",
            "offset_no - offset_before - 1 as n_missing",
            "before_at",
            "produced_at as after_at",
        )
    )
