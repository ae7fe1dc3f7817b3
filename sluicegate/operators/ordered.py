"""Skew-tolerant running aggregates over ordered rows.

A window partitioned by lane sorts the whole lane in one task, and one lane may hold a third of all
rows. :func:`with_running_aggregates` produces the same values without that bottleneck. When a key
is too large for one task, it range-partitions the rows into evenly sized slices, applies the window
within each slice, and merges in the partial aggregates of the preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sluicegate.session import materialize, shuffle_partition_count

# "auto" counts rows per key to detect skew; "always" and "never" skip that check.
SPLIT_HOT_KEYS_CONF = "spark.sluicegate.splitHotKeys"
# Below this row count, sorting a key in a single task is faster than slicing it.
MIN_HOT_ROWS = 50_000
SLICES_PER_TASK = 4

PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame of ordered rows.

    Attributes:
        value: The expression to aggregate.
        frame: The window frame bounds, relative to the current row.
        fold: The window function.
        summarize: Computes one slice's partial aggregate from the value and the row's sort key.
        merge: Combines the value carried from other slices with the result for the row's own slice.
    """

    value: Column
    frame: tuple[int, int]
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _sum_aggregate(value: Column, frame: tuple[int, int], merge) -> RunningAggregate:
    return RunningAggregate(
        value.cast("long"), frame, F.sum, lambda v, _: F.sum(v), merge
    )


def _last(value: Column, frame: tuple[int, int]) -> RunningAggregate:
    return RunningAggregate(
        value,
        frame,
        fold=lambda v: F.last(v, ignorenulls=True),
        summarize=lambda v, sort_key: F.max_by(v, F.when(v.isNotNull(), sort_key)),
        merge=lambda carry, local: F.coalesce(local, carry),
    )


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum through the current row. Booleans count as 0 or 1."""
    return _sum_aggregate(
        value,
        CUMULATIVE_FRAME,
        lambda carry, local: F.coalesce(carry + local, carry, local),
    )


def running_count() -> RunningAggregate:
    """Return the 1-based row number within the key."""
    return running_sum(F.lit(1))


def total(value: Column) -> RunningAggregate:
    """Return the sum over all rows with the same key."""
    return _sum_aggregate(value, FULL_FRAME, F.coalesce)


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum value up to and including the current row."""
    return RunningAggregate(
        value, CUMULATIVE_FRAME, F.max, lambda v, _: F.max(v), F.greatest
    )


def last_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null value up to and including the current row."""
    return _last(value, CUMULATIVE_FRAME)


def previous_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return _last(value, PRECEDING_FRAME)


def has_hot_key(df: DataFrame, *keys: str) -> bool:
    """Return whether any key exceeds both ``MIN_HOT_ROWS`` and the mean shuffle partition size.

    Only the key columns are read, so call this on a stored table rather than a derived DataFrame.
    """
    mode = df.sparkSession.conf.get(SPLIT_HOT_KEYS_CONF, "auto")
    if mode not in ("auto", "always", "never"):
        raise ValueError(
            f"{SPLIT_HOT_KEYS_CONF} must be auto, always or never, got {mode!r}"
        )
    if mode != "auto":
        return mode == "always"
    max_key_rows, n_rows = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    return n_rows is not None and max_key_rows > max(
        MIN_HOT_ROWS, n_rows / shuffle_partition_count(df.sparkSession)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, RunningAggregate],
    *,
    split: bool,
) -> DataFrame:
    """Add the aggregates in ``columns``, partitioned by ``keys`` in ascending ``order_by`` order.

    Pass the result of :func:`has_hot_key` as ``split``. It affects the query plan, not the result.
    """
    if split:
        return _aggregate_in_slices(df, keys, order_by, columns)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {name: _apply_window(agg, window) for name, agg in columns.items()}
    )


def _apply_window(agg: RunningAggregate, window: WindowSpec) -> Column:
    return agg.fold(agg.value).over(window.rowsBetween(*agg.frame))


def _aggregate_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    n_slices = SLICES_PER_TASK * shuffle_partition_count(df.sparkSession)
    # Range boundaries are sampled, so materialize to give both branches below the same slices.
    sliced_df = materialize(
        df.repartitionByRange(n_slices, *keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    )
    slice_keys = [*keys, "_slice"]
    carry_cols = {name: f"_carried_{name}" for name in columns}

    sort_key = F.struct(*order_by)
    partial_aggs_df = sliced_df.groupBy(*slice_keys).agg(
        *(
            agg.summarize(agg.value, sort_key).alias(carry_cols[name])
            for name, agg in columns.items()
        )
    )
    carry_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_df = partial_aggs_df.select(
        *(F.col(name).alias(f"_carry_key_{name}") for name in slice_keys),
        F.count("*").over(carry_window.rowsBetween(*FULL_FRAME)).alias("_n_slices"),
        *(
            agg.fold(F.col(carry_cols[name]))
            .over(
                carry_window.rowsBetween(
                    *(FULL_FRAME if agg.frame == FULL_FRAME else PRECEDING_FRAME)
                )
            )
            .alias(carry_cols[name])
            for name, agg in columns.items()
        ),
    ).filter(F.col("_n_slices") > 1)

    local_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    local_df = sliced_df.repartitionById(n_slices, "_slice").withColumns(
        {name: _apply_window(agg, local_window) for name, agg in columns.items()}
    )
    join_condition = reduce(
        and_,
        (F.col(name).eqNullSafe(F.col(f"_carry_key_{name}")) for name in slice_keys),
    )
    # Safe to broadcast: only a slice's first and last keys can span slices, so carry_df has at most
    # two rows per slice.
    return (
        local_df.join(F.broadcast(carry_df), join_condition, "left")
        .withColumns(
            {
                name: agg.merge(F.col(carry_cols[name]), F.col(name))
                for name, agg in columns.items()
            }
        )
        .drop("_slice", *carry_df.columns)
    )
