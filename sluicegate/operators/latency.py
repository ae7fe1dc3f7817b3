"""Volume and acknowledgment latency metrics computed from the delivery log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicegate.functions.times import (
    MICROS_PER_MILLI,
    MICROS_PER_SECOND,
    floor_time,
    to_utc_date,
)
from sluicegate.operators.acks import (
    send_failure_reason,
    get_distinct_sends,
    with_acks,
    with_first_response,
)
from sluicegate.operators.ordered import (
    has_hot_key,
    running_sum,
    with_running_aggregates,
    total,
)
from sluicegate.outcomes import Route
from sluicegate.settings import DEFAULT_SETTINGS, IngestSettings

# Limits the rank error of approximate percentiles to 0.05 percent of the rows.
SKETCH_ACCURACY = 2_000


def _rank_delays(sends_df: DataFrame, keys: Sequence[str], split: bool) -> DataFrame:
    """Rank each group's ack delays by sorting, as ``percentile`` would hold the group in memory."""
    is_acked = F.col("ack_us").isNotNull()
    rank_aggs = {"delay_rank": running_sum(is_acked), "n_delays": total(is_acked)}
    return with_running_aggregates(
        sends_df, keys, ["ack_us", "seq"], rank_aggs, split=split
    )


def _delay_percentile(percent: int) -> Column:
    """Return the delay at rank ``ceil(percent / 100 * n)``, using exact integer arithmetic."""
    rank_sql = f"(n_delays * {percent} + 99) div 100"
    return F.expr(
        f"max(case when delay_rank = {rank_sql} then ack_us end) as p{percent}_us"
    )


def _sum_or_zero(sql_expr: str) -> Column:
    return F.expr(f"coalesce(sum({sql_expr}), 0)")


def delivery_stats(
    log_df: DataFrame, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute volume totals, the last offset and exact ack percentiles per lane and outcome."""
    responses_df = with_first_response(
        get_distinct_sends(log_df, "channel_id", "offset_id", "n_records", "n_bytes"),
        log_df,
    )
    outcome = F.coalesce(
        send_failure_reason(settings.ack_timeout_ms), F.lit(Route.SUCCESS)
    )
    group_keys = ["stream_id", "outcome"]
    return (
        _rank_delays(
            responses_df.withColumn("outcome", outcome),
            group_keys,
            has_hot_key(log_df, "stream_id"),
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_batches"),
            _sum_or_zero("n_records").alias("n_records"),
            _sum_or_zero("n_bytes").alias("n_bytes"),
            F.max_by("offset_id", "seq").alias("last_offset"),
            _delay_percentile(50),
            _delay_percentile(95),
        )
    )


def daily_ack_latency(
    log_df: DataFrame, p50_target_ms: int, p95_target_ms: int
) -> DataFrame:
    """Compute exact p50 and p95 ack latency per lane and day, and check both against targets."""
    sends_df = get_distinct_sends(log_df, "channel_id", "offset_id").filter(
        "offset_id is not null"
    )
    sends_with_acks_df = with_acks(sends_df, log_df).withColumn(
        "send_day", to_utc_date(F.col("sent_at"))
    )
    group_keys = ["stream_id", "send_day"]
    meets_target = (F.col("p50_us") <= p50_target_ms * MICROS_PER_MILLI) & (
        F.col("p95_us") <= p95_target_ms * MICROS_PER_MILLI
    )
    return (
        _rank_delays(sends_with_acks_df, group_keys, has_hot_key(log_df, "stream_id"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_sends"),
            F.count("ack_us").alias("n_acked"),
            _delay_percentile(50),
            _delay_percentile(95),
            F.max("ack_us").alias("max_us"),
        )
        .withColumn("meets_target", meets_target.eqNullSafe(True))
    )


def estimated_ack_latency(log_df: DataFrame) -> DataFrame:
    """Estimate daily ack percentiles across all lanes, using mergeable sketches to avoid a sort."""
    acked_df = with_acks(
        get_distinct_sends(log_df, "channel_id", "offset_id"), log_df
    ).filter("ack_us is not null")
    return (
        acked_df.groupBy(to_utc_date(F.col("sent_at")).alias("send_day"))
        .agg(
            F.count("*").alias("n_acked"),
            F.percentile_approx("ack_us", [0.5, 0.95, 0.99], SKETCH_ACCURACY).alias(
                "p"
            ),
        )
        .selectExpr(
            "send_day", "n_acked", "p[0] as p50_us", "p[1] as p95_us", "p[2] as p99_us"
        )
    )


def timeout_effects(log_df: DataFrame, timeouts_s: Sequence[int]) -> DataFrame:
    """Count the timed-out sends and duplicated records each timeout would cause, per lane."""
    sends_df = get_distinct_sends(
        log_df, "channel_id", "offset_id", "n_records"
    ).filter("offset_id is not null")
    within_timeout = (
        F.col("answer_us") <= F.col("timeout_s").cast("long") * MICROS_PER_SECOND
    )
    return (
        with_first_response(sends_df, log_df)
        .withColumn("timeout_s", F.explode(F.lit(list(timeouts_s))))
        .withColumn("in_time", within_timeout.eqNullSafe(True))
        .withColumn("needless", F.expr("not in_time and acked_at is not null"))
        .groupBy("stream_id", "timeout_s")
        .agg(
            F.expr("count_if(in_time and answer_reason is null) as n_acked"),
            F.expr("count_if(in_time and answer_reason is not null) as n_errors"),
            F.expr("count_if(not in_time) as n_timed_out"),
            F.count_if("needless").alias("n_needless"),
            _sum_or_zero("case when needless then n_records end").alias(
                "records_doubled"
            ),
        )
    )


def throughput_by_lane(log_df: DataFrame) -> DataFrame:
    """Compute each lane's total volume and its peak second by bytes sent."""
    per_second_df = (
        get_distinct_sends(log_df, "n_records", "n_bytes")
        .groupBy(
            "stream_id", floor_time(F.col("sent_at"), MICROS_PER_SECOND).alias("second")
        )
        .agg(
            F.count("*").alias("n_batches"),
            _sum_or_zero("n_records").alias("n_records"),
            _sum_or_zero("n_bytes").alias("n_bytes"),
        )
    )
    peak_sql = "max_by(struct(n_bytes, second, n_records), struct(n_bytes, -unix_micros(second)))"
    return (
        per_second_df.groupBy("stream_id")
        .agg(
            F.sum("n_batches").alias("n_batches"),
            F.sum("n_records").alias("total_records"),
            F.sum("n_bytes").alias("total_bytes"),
            F.count("*").alias("active_seconds"),
            F.expr(peak_sql).alias("peak"),
        )
        .selectExpr(
            "* except (peak)",
            "peak.n_bytes as peak_bytes",
            "peak.second as peak_second",
            "peak.n_records as peak_records",
            "total_records / n_batches as mean_batch_records",
        )
    )


def fit_ack_latency(
    log_df: DataFrame, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a least-squares regression of ``ln(ack delay in ms)`` on record count and kilobytes.

    The model is trained on sends acknowledged within the timeout. The closed-form solution needs
    only means and covariances, which are computed in a single pass. A feature that is constant, or
    collinear with the other, gets a coefficient of 0.
    """
    timeout_us = settings.ack_timeout_ms * MICROS_PER_MILLI
    training_df = (
        with_acks(
            get_distinct_sends(
                log_df, "channel_id", "offset_id", "n_records", "n_bytes"
            ),
            log_df,
        )
        .filter(F.col("ack_us").between(1, timeout_us))
        .dropna(subset=["n_records", "n_bytes"])
        .selectExpr(
            "double(n_records) as r", "n_bytes / 1024 as k", "ln(ack_us / 1000) as y"
        )
    )
    moments_df = training_df.selectExpr(
        "count(*) as n_sends",
        *(f"avg({a}) as mean_{a}" for a in "rky"),
        *(
            f"covar_pop({a}, {b}) as {a}{b}"
            for a, b in ("rr", "rk", "ry", "kk", "ky", "yy")
        ),
    )
    # Fit the kilobyte coefficient on the residuals left after regressing on record count.
    return (
        moments_df.selectExpr("*", "if(rr = 0, 0, rk / rr) as k_per_r")
        .selectExpr("*", "kk - k_per_r * rk as kk_rest", "ky - k_per_r * ry as ky_rest")
        .selectExpr("*", "if(kk_rest <= 1e-12 * kk, 0, ky_rest / kk_rest) as per_kb")
        .selectExpr("*", "if(rr = 0, 0, ry / rr) - per_kb * k_per_r as per_record")
        .selectExpr(
            "n_sends",
            "mean_y - per_record * mean_r - per_kb * mean_k as intercept",
            "per_record",
            "per_kb",
            "sqrt(abs(yy - per_record * ry - per_kb * ky)) as rmse",
        )
    )
