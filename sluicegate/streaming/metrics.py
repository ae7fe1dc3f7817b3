"""Throughput and latency metrics for streaming ingestion."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicegate.outcomes import Route

BATCH_METRICS_DDL = (
    "n_records bigint, n_delivered bigint, n_bytes bigint, "
    "pulled_at timestamp, visible_at timestamp, committed_at timestamp"
)


def compute_batch_metrics(
    batch_df: DataFrame, visible_at: datetime, committed_at: datetime
) -> DataFrame:
    """Aggregate a micro-batch into one row of volume metrics and timestamps.

    ``visible_at`` is when its rows became readable; ``committed_at`` is when all writes finished.
    """
    return batch_df.agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("route") == Route.SUCCESS).alias("n_delivered"),
        F.sum("size_bytes").alias("n_bytes"),
        F.min("pulled_at").alias("pulled_at"),
        F.lit(visible_at).alias("visible_at"),
        F.lit(committed_at).alias("committed_at"),
    )


def compute_run_metrics(batch_metrics_df: DataFrame) -> DataFrame:
    """Aggregate per-batch metrics into one summary row for the run.

    Throughput excludes idle time between micro-batches. Both latencies are measured from the start
    of the micro-batch.
    """
    latencies_df = batch_metrics_df.selectExpr(
        "*",
        "(unix_micros(committed_at) - unix_micros(pulled_at)) / 1000 as commit_ms",
        "(unix_micros(visible_at) - unix_micros(pulled_at)) / 1000 as visible_ms",
    )
    totals_df = latencies_df.selectExpr(
        "count(*) as n_batches",
        "coalesce(sum(n_records), 0) as n_records",
        "coalesce(sum(n_delivered), 0) as n_delivered",
        "coalesce(sum(n_bytes), 0) / pow(1024, 2) as megabytes",
        "sum(commit_ms) / 1000 as busy_seconds",
        *(
            f"percentile_approx({latency}_ms, {percentile / 100}) as {latency}_p{percentile}_ms"
            for latency in ("commit", "visible")
            for percentile in (50, 95)
        ),
    )
    return totals_df.selectExpr(
        "*",
        "try_divide(n_records, busy_seconds) as records_per_second",
        "try_divide(megabytes, busy_seconds) as megabytes_per_second",
    )
