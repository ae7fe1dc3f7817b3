"""Detect outages (periods when a lane had no open channel) and the messages they affected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicegate.operators.ordered import (
    has_hot_key,
    last_non_null,
    previous_non_null,
    running_sum,
    with_running_aggregates,
)
from sluicegate.outcomes import LogKind, Reason, Route
from sluicegate.schemas import LOG_KEY
from sluicegate.settings import DEFAULT_RECOVERY, RecoveryPolicy

MAX_TIMESTAMP_MICROS = 2**63 - 1


def _state_changes(log_df: DataFrame) -> DataFrame:
    changes_df = log_df.filter(F.col("kind").isin(LogKind.OPEN, LogKind.DOWN))
    return changes_df.select(*LOG_KEY, "logged_at", "kind").distinct()


def with_lane_state(
    df: DataFrame, log_df: DataFrame, time_col: str, split: bool
) -> DataFrame:
    """Add ``lane_state`` and ``state_since`` from the lane's latest ``open`` or ``down`` event.

    This is an as-of join on ``time_col``: rows and state changes are sorted into one timeline per
    lane, and the state is forward-filled. Every column of ``df`` is shuffled, so keep it narrow.
    """
    # On equal timestamps, state changes sort before rows, and the change with the highest seq wins.
    changes_df = _state_changes(log_df).selectExpr(
        "stream_id",
        "logged_at as _moment",
        "false as _is_row",
        "seq as _tie",
        "struct(kind as lane_state, logged_at as state_since) as _change",
    )
    probe_df = df.withColumns(
        {
            "_moment": F.col(time_col),
            "_is_row": F.lit(True),
            "_tie": F.xxhash64(*df.columns),
        }
    )
    timeline_df = probe_df.unionByName(changes_df, allowMissingColumns=True)
    state_aggs = {"_state": last_non_null(F.col("_change"))}
    return (
        with_running_aggregates(
            timeline_df,
            ["stream_id"],
            ["_moment", "_is_row", "_tie"],
            state_aggs,
            split=split,
        )
        .filter("_is_row")
        .select(*df.columns, "_state.*")
    )


def route_outages(pulls_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Route pulls made while their lane was down to ``retry``, before any screening.

    Adds the lane state columns plus ``route`` and ``reason``, which are null if the lane was up.
    """
    pulls_with_state_df = with_lane_state(
        pulls_df, log_df, "pulled_at", has_hot_key(pulls_df, "stream_id")
    )
    is_down = F.col("lane_state") == LogKind.DOWN
    return pulls_with_state_df.withColumns(
        {
            "route": F.when(is_down, Route.RETRY),
            "reason": F.when(is_down, Reason.SINK_UNAVAILABLE),
        }
    )


def _find_outages(log_df: DataFrame) -> DataFrame:
    is_open = F.col("kind") == LogKind.OPEN
    # Group by the previous open event, which is the same for an outage's failed reconnects and for
    # the open event that ends it.
    previous_open_aggs = {"since": previous_non_null(F.when(is_open, F.col("seq")))}
    is_skewed = has_hot_key(log_df, "stream_id")
    return (
        with_running_aggregates(
            _state_changes(log_df),
            ["stream_id"],
            ["seq"],
            previous_open_aggs,
            split=is_skewed,
        )
        .groupBy("stream_id", "since")
        .agg(
            F.min("seq").alias("first_seq"),
            F.min_by("logged_at", "seq").alias("started_at"),
            F.max(F.when(is_open, F.col("logged_at"))).alias("ended_at"),
            F.count_if(~is_open).alias("n_failed_reconnects"),
        )
        .filter("n_failed_reconnects > 0")
    )


def outage_periods(
    log_df: DataFrame, pulls_df: DataFrame, recovery: RecoveryPolicy = DEFAULT_RECOVERY
) -> DataFrame:
    """Return each run of consecutive failed reconnects and the number of pulls made during it.

    The pull count is the lane's cumulative count at the end of the outage minus that at its start.
    Both come from a single running sum, which avoids a range join.
    """
    end_micros_sql = f"coalesce(unix_micros(ended_at), {MAX_TIMESTAMP_MICROS})"
    boundaries_df = _find_outages(log_df).selectExpr(
        "stream_id",
        "struct(first_seq, started_at, ended_at, n_failed_reconnects) as outage",
        f"stack(2, unix_micros(started_at), -1, {end_micros_sql}, 1) as (moment, sign)",
        "0L as n_pulls",
    )
    pull_counts_df = pulls_df.groupBy(
        "stream_id", F.unix_micros("pulled_at").alias("moment")
    ).agg(F.count("*").alias("n_pulls"))
    timeline_df = boundaries_df.unionByName(pull_counts_df, allowMissingColumns=True)
    # Ordering by n_pulls sorts an outage boundary before pulls with the same timestamp.
    cumulative_df = with_running_aggregates(
        timeline_df,
        ["stream_id"],
        ["moment", "n_pulls"],
        {"n_before": running_sum(F.col("n_pulls"))},
        split=has_hot_key(pulls_df, "stream_id"),
    )
    return (
        cumulative_df.filter("outage is not null")
        .groupBy("stream_id", "outage")
        .agg(F.expr("greatest(sum(sign * n_before), 0) as n_bounced"))
        .select(
            "stream_id",
            "outage.*",
            (F.col("outage.n_failed_reconnects") > recovery.retries).alias(
                "beyond_recovery"
            ),
            "n_bounced",
        )
    )
