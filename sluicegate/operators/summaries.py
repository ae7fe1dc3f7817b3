"""Traffic statistics computed from small, mergeable summaries to avoid shuffling raw rows."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicegate.functions.content import get_attribute, content_size
from sluicegate.functions.times import to_utc_date
from sluicegate.operators.ordered import CUMULATIVE_FRAME, FULL_FRAME

# A HyperLogLog sketch with 2**16 registers has a standard error of 0.4 percent.
DISTINCT_REGISTER_BITS = 16
# Every task builds a sketch. Pre-merge them in this many groups so no single task receives them all.
MERGE_GROUPS = 512


def _merge_group() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("merge_group")


def message_size_percentiles(messages: DataFrame) -> DataFrame:
    """Compute message size percentiles and the maximum size per producer.

    Sizes have low cardinality, so an exact histogram is smaller than a quantile sketch and loses
    no precision. The window has one row per distinct size.
    """
    histogram = messages.groupBy(
        get_attribute("producer").alias("producer"),
        content_size(F.col("content")).alias("size"),
    ).agg(F.count("*").alias("n"))
    size_window = Window.partitionBy("producer").orderBy("size")
    cumulative_counts = histogram.withColumns(
        {
            "n_up_to": F.sum("n").over(size_window.rowsBetween(*CUMULATIVE_FRAME)),
            "n_all": F.sum("n").over(size_window.rowsBetween(*FULL_FRAME)),
        }
    )
    quantiles_per_mille = {"p50_bytes": 500, "p99_bytes": 990, "p999_bytes": 999}
    return cumulative_counts.groupBy("producer").agg(
        F.sum("n").alias("n_messages"),
        F.max("size").alias("max_bytes"),
        *(
            F.expr(
                f"min(case when n_up_to * 1000 >= n_all * {per_mille} then size end) as {name}"
            )
            for name, per_mille in quantiles_per_mille.items()
        ),
    )


def _merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("arrival_day").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch")
    )


def daily_record_sketches(messages: DataFrame) -> DataFrame:
    """Return the row count and an HLL sketch of record ids for each arrival day."""
    arrival_day = to_utc_date(F.col("arrived_at")).alias("arrival_day")
    partial_sketches = messages.groupBy(arrival_day, _merge_group()).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("record_id", DISTINCT_REGISTER_BITS).alias("sketch"),
    )
    return _merge_daily_sketches(partial_sketches)


def distinct_records_to_date(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct records from one or more stored sketches per day."""
    # An unpartitioned window is safe: it has one row per calendar day regardless of traffic volume.
    cumulative_window = Window.orderBy("arrival_day").rowsBetween(*CUMULATIVE_FRAME)
    return _merge_daily_sketches(sketches).select(
        "arrival_day",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("distinct_records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_to_date"
        ),
    )


def frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return values found in at least ``min_share`` of non-null rows, with ``n`` and ``n_total``.

    At most ``1 / min_share`` values can qualify, so this reduces to a top-k by count. The rollup
    computes the grand total in the same pass, and it ranks first in the top-k.
    """
    counts = (
        df.select(value.alias("value"))
        .dropna()
        .rollup("value")
        .agg(F.count("*").alias("n"))
    )
    top_counts = counts.orderBy(F.desc("n")).limit(math.ceil(1 / min_share) + 1)
    return top_counts.withColumn(
        "n_total", F.max("n").over(Window.partitionBy())
    ).filter(F.col("value").isNotNull() & (F.col("n") / F.col("n_total") >= min_share))
