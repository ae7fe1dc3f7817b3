"""Backlog metrics: records sent but not acknowledged, and messages queued but not pulled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicegate.functions.times import to_utc_date
from sluicegate.operators.joins import lookup_join
from sluicegate.operators.ordered import (
    has_hot_key,
    previous_non_null,
    running_max,
    running_sum,
    with_running_aggregates,
)
from sluicegate.outcomes import LogKind
from sluicegate.schemas import MESSAGE_KEY
from sluicegate.settings import DEFAULT_SETTINGS, IngestSettings

CHANNEL_KEY = ("stream_id", "channel_id")


def _filter_offset_rows(log: DataFrame, *kinds: str) -> DataFrame:
    return log.filter(F.col("kind").isin(*kinds)).dropna(
        subset=["channel_id", "offset_id"]
    )


def offset_if_kind(kind: str) -> Column:
    """Return the offset for rows of the given ``kind``, and null otherwise."""
    return F.when(F.col("kind") == kind, F.col("offset_id"))


def _track_inflight(
    log: DataFrame,
    channels: DataFrame,
    settings: IngestSettings,
    split: bool,
    *extra_cols: str
) -> DataFrame:
    events = _filter_offset_rows(log, LogKind.SEND, LogKind.ACK)
    events = events.select(
        *CHANNEL_KEY, "seq", "kind", "offset_id", *extra_cols
    ).distinct()
    with_limits = events.join(
        channels.select("channel_id", "max_inflight"), "channel_id", "left"
    )
    max_offsets = {
        "sent": running_max(offset_if_kind(LogKind.SEND)),
        "acked": running_max(offset_if_kind(LogKind.ACK)),
    }
    return (
        with_running_aggregates(
            with_limits, CHANNEL_KEY, ["seq"], max_offsets, split=split
        )
        .withColumns(
            {
                "inflight": F.expr(
                    "greatest(coalesce(sent, -1) - coalesce(acked, -1), 0)"
                ),
                "max_inflight": F.coalesce(
                    "max_inflight", F.lit(settings.max_inflight)
                ),
            }
        )
        .withColumn("at_limit", F.expr("inflight >= max_inflight"))
    )


def inflight_backlog(
    log: DataFrame, channels: DataFrame, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each channel's in-flight count after every send and ack, and whether it is at its limit.

    Acks are cumulative: each covers all lower offsets. A channel without its own limit falls back
    to ``settings.max_inflight``.
    """
    inflight = _track_inflight(log, channels, settings, has_hot_key(log, *CHANNEL_KEY))
    return inflight.select(
        "stream_id", "seq", "channel_id", "inflight", "max_inflight", "at_limit"
    )


def backpressure_periods(
    log: DataFrame, channels: DataFrame, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per contiguous period in which a channel was at its in-flight limit."""
    split = has_hot_key(log, *CHANNEL_KEY)
    inflight = _track_inflight(log, channels, settings, split, "logged_at")
    # Gaps and islands: key a period's rows, and the row that ends it, by the previous `seq` that
    # was below the limit.
    period_key = {
        "since": previous_non_null(F.expr("case when not at_limit then seq end"))
    }
    return (
        with_running_aggregates(inflight, CHANNEL_KEY, ["seq"], period_key, split=split)
        .groupBy(*CHANNEL_KEY, "since")
        .agg(
            F.min("seq").alias("first_seq"),
            F.min_by("logged_at", "seq").alias("started_at"),
            F.expr("max(case when not at_limit then logged_at end) as ended_at"),
            F.expr("max(case when at_limit then inflight end) as peak_inflight"),
            F.count_if(F.col("at_limit") & (F.col("kind") == LogKind.SEND)).alias(
                "n_sends"
            ),
        )
        .filter("peak_inflight is not null")
        .selectExpr("stream_id", "first_seq", "* except (stream_id, first_seq, since)")
    )


def unconfirmed_sends(log: DataFrame, channels: DataFrame) -> DataFrame:
    """Summarize each channel's sends past its last ack, with the channel that must resend them."""
    acks = _filter_offset_rows(log, LogKind.ACK)
    last_acks = acks.groupBy(*CHANNEL_KEY).agg(F.max("offset_id").alias("last_acked"))
    sends = _filter_offset_rows(log, LogKind.SEND).select(
        *CHANNEL_KEY, "seq", "offset_id", "n_records"
    )
    replacements = channels.groupBy(F.col("recreated_from").alias("channel_id")).agg(
        F.min("channel_id").alias("replaced_by")
    )
    unconfirmed = (
        lookup_join(sends, last_acks, CHANNEL_KEY)
        .withColumn("last_acked", F.coalesce("last_acked", F.lit(-1)))
        .filter("offset_id > last_acked")
        .distinct()
        .groupBy(*CHANNEL_KEY, "last_acked")
        .agg(
            F.max("offset_id").alias("last_sent"),
            F.count("*").alias("n_batches"),
            F.expr("coalesce(sum(n_records), 0) as n_records"),
        )
    )
    return lookup_join(unconfirmed, replacements, ["channel_id"])


def queue_depth_peaks(messages: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return the peak queue depth per stream and day, measured at message arrivals.

    Each message contributes +1 on arrival and -1 when pulled, so the depth is a running sum over
    timestamps and no self-join of wait intervals is needed.
    """
    wait_intervals = (
        messages.groupBy(*MESSAGE_KEY)
        .agg(
            F.min("stream_id").alias("stream_id"),
            F.min("arrived_at").alias("arrived_at"),
        )
        .join(pulls.select(*MESSAGE_KEY, "pulled_at"), list(MESSAGE_KEY), "left")
    )
    # Treat a pull logged before the arrival as zero wait time.
    deltas = wait_intervals.selectExpr(
        "stream_id",
        "pulled_at is null as never_pulled",
        "stack(2, arrived_at, 1, if(pulled_at < arrived_at, arrived_at, pulled_at), -1)"
        " as (moment, change)",
    ).filter("moment is not null")
    net_deltas = deltas.groupBy("stream_id", "moment").agg(
        F.sum("change").alias("change"),
        F.expr("count_if(change > 0) as n_arrived"),
        F.count_if("never_pulled").alias("n_never_pulled"),
    )
    depth = {"depth": running_sum(F.col("change"))}
    return (
        with_running_aggregates(
            net_deltas,
            ["stream_id"],
            ["moment"],
            depth,
            split=has_hot_key(messages, "stream_id"),
        )
        .filter("n_arrived > 0")
        .groupBy("stream_id", to_utc_date(F.col("moment")).alias("arrival_day"))
        .agg(
            F.sum("n_arrived").alias("n_arrived"),
            F.sum("n_never_pulled").alias("n_never_pulled"),
            F.max("depth").alias("peak_depth"),
            F.expr("max_by(moment, struct(depth, -unix_micros(moment))) as peak_at"),
        )
    )
