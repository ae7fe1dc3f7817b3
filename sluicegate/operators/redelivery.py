"""Remove the duplicates caused by at-least-once delivery.

Duplicates are combined before the shuffle, so even a heavily repeated message reaches its task as
only one row per input partition of a table, or per Arrow batch of a stream.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluicegate.functions.names import all_columns
from sluicegate.schemas import MESSAGE_KEY
from sluicegate.session import shuffle_partition_count

# Maximum number of full message rows that one task should sort during deduplication.
TASK_ROWS = 250_000


def _keep_lowest_attempt(
    messages: DataFrame, *keys: str, count_as: str | None = None
) -> DataFrame:
    if count_as:
        # A window count would shuffle every duplicate; groupBy pre-aggregates before the shuffle.
        row_struct = F.struct(*all_columns(messages.drop(*keys)))
        # Ties on attempt keep the first row. The aggregate reuses this sort instead of adding one.
        sorted_df = messages.sortWithinPartitions(*keys, "attempt")
        grouped = sorted_df.withColumn(
            "_position", F.monotonically_increasing_id()
        ).groupBy(*keys)
        lowest_attempt_row = F.min_by(
            row_struct, F.struct("attempt", "_position")
        ).alias("_lowest")
        return grouped.agg(lowest_attempt_row, F.count("*").alias(count_as)).select(
            *keys, "_lowest.*", count_as
        )
    # Spark applies the rank = 1 filter both before and after the shuffle.
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("attempt"))
    return messages.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def repartition_for_dedup(messages: DataFrame, *keys: str) -> DataFrame:
    """Repartition a stored queue by ``keys`` to limit how much each deduplication task sorts.

    Otherwise each task sorts a whole input split, which is many times larger in memory than on
    disk. This shuffle replaces the one that deduplication would add. Only when a key is too large
    for one task are rows salted by input partition, then combined before a second shuffle.
    """
    n_rows, max_key_rows = (
        messages.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    if not n_rows or n_rows <= TASK_ROWS:
        return messages
    n_partitions = max(
        shuffle_partition_count(messages.sparkSession), math.ceil(n_rows / TASK_ROWS)
    )
    is_balanced = max_key_rows <= TASK_ROWS
    return messages.repartition(
        n_partitions, *keys, *([] if is_balanced else [F.spark_partition_id()])
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Return one row per ``record_id`` and ``attempt``. Rows that match on both are duplicates."""
    return _keep_lowest_attempt(messages, *MESSAGE_KEY)


def first_attempts(messages: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the row with the lowest attempt for each record.

    If given, ``count_as`` names an extra column with the record's row count, from the same pass.
    """
    return _keep_lowest_attempt(messages, "record_id", count_as=count_as)


def deduplicate_within_batches(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row of each key in each Arrow batch, without state or a shuffle.

    Spark's streaming deduplication has no map-side step and sends all rows of a key to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [range(len(batch))]
            )
            first_rows = indexed_keys.group_by(list(keys), use_threads=False).aggregate(
                [("_row", "min")]
            )
            has_duplicates = len(first_rows) < len(batch)
            yield (
                batch.take(first_rows["_row_min"].combine_chunks().sort())
                if has_duplicates
                else batch
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def drop_redelivered(
    messages: DataFrame,
    delivered_df: DataFrame | None = None,
    within: str | None = None,
) -> DataFrame:
    """Deduplicate by ``record_id`` and exclude the IDs in ``delivered_df``.

    Batch input keeps the lowest attempt. Streaming input keeps the first row seen and stores every
    ID in state. Set ``within``, such as ``"1 day"``, to let an ID expire that long after it is
    read. The watermark uses processing time, so no message is ever dropped as late.
    """
    if not messages.isStreaming:
        deduped_df = first_attempts(messages)
    elif within:
        deduped_df = deduplicate_within_batches(messages, "record_id").withColumn(
            "_read_at", F.current_timestamp()
        )
        deduped_df = deduped_df.withWatermark("_read_at", within)
        deduped_df = deduped_df.dropDuplicatesWithinWatermark(["record_id"]).drop(
            "_read_at"
        )
    else:
        deduped_df = deduplicate_within_batches(messages, "record_id").dropDuplicates(
            ["record_id"]
        )
    if delivered_df is None:
        return deduped_df
    return deduped_df.join(
        delivered_df.select("record_id").distinct(), "record_id", "left_anti"
    )


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Return the distinct rows of a table with no primary key, with counts in ``n_copies``."""
    return rows.groupBy(*all_columns(rows)).agg(F.count("*").alias("n_copies"))
