"""List a directory once, in parallel, and distribute its files across read tasks."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicegate.filesystem import FileSystem
from sluicegate.session import materialize, with_size_estimate
from sluicegate.sources.direct import (
    FILES_ARROW_SCHEMA,
    FILES_DDL,
    walk_files,
    to_record_batches,
    compile_glob,
    iter_rows,
)

# Number of entries a listing task visits before deferring the rest to other tasks.
TASK_ENTRIES = 10_000
# Maximum bytes per read task, the minimum when cores are idle, and the file open cost in bytes.
TASK_BYTES = 128 * 1024**2
MIN_TASK_BYTES = 4 * 1024**2
OPENING_BYTES = 64 * 1024

SIZE_AGGREGATES = (
    "count(size_bytes)",
    "coalesce(sum(size_bytes), 0)",
    "coalesce(max(size_bytes), 0)",
)


def estimate_read_tasks(spark: SparkSession, n_files: int, n_bytes: int) -> int:
    """Estimate how many tasks to use for reading ``n_files`` files totalling ``n_bytes``."""
    cost = n_bytes + n_files * OPENING_BYTES
    cores = spark.sparkContext.defaultParallelism
    return max(1, math.ceil(cost / TASK_BYTES), min(cores, cost // MIN_TASK_BYTES))


@dataclass(frozen=True)
class FileListing:
    """File metadata (``path``, ``modified_at``, ``size_bytes``) and its ``SIZE_AGGREGATES``.

    For a stream the aggregates are unknown and unnecessary, as the source already partitions files.
    """

    files: DataFrame
    n_files: int = 0
    n_bytes: int = 0
    largest: int = 0

    def dealt(self, splits: DataFrame, size: Column) -> DataFrame:
        """Repartition ``splits`` (files or blocks) so that tasks read roughly equal bytes.

        Splits are assigned round-robin, largest first.
        """
        if splits.isStreaming:
            return splits
        n_tasks = estimate_read_tasks(splits.sparkSession, self.n_files, self.n_bytes)
        task_id = F.pmod(
            F.monotonically_increasing_id() + F.hash(F.spark_partition_id()), n_tasks
        )
        sorted_splits = splits.sortWithinPartitions(size.desc(), *splits.columns)
        assigned = sorted_splits.withColumn("_task", task_id.cast("int"))
        return with_size_estimate(
            assigned.repartitionById(n_tasks, "_task").drop("_task"), self.n_bytes
        )

    def whole_files(self) -> DataFrame:
        """Return the files partitioned by size, with each file read by a single task."""
        return self.dealt(self.files, F.col("size_bytes"))


def resolve_root(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` as a fully qualified path that tasks can open. Raise if it is missing."""
    filesystem = FileSystem(spark, folder)
    if not filesystem.exists(folder):
        raise FileNotFoundError(folder)
    return filesystem.qualified(folder)


def list_files(
    spark: SparkSession, folder: str, pattern: str | None = None
) -> FileListing:
    """List all files under ``folder`` that match the glob, including empty and hidden files.

    The tree is traversed breadth first on the executors. Each task stops after ``TASK_ENTRIES``
    entries, and those it discovered but did not visit are redistributed to the next job's tasks.
    A small tree therefore takes one job, and a large tree of any shape is listed in parallel, except
    for enumerating the names in a single directory. The result is materialized to avoid relisting.
    """
    name_regex = compile_glob(pattern)
    budget = TASK_ENTRIES
    entry_schema = FILES_ARROW_SCHEMA.append(pa.field("is_folder", pa.bool_()))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            walk_files(iter_rows(batches), name_regex, budget), entry_schema
        )

    root = F.lit(resolve_root(spark, folder)).alias("path")
    pending = spark.range(0, 1, 1, 1).select(root, F.lit(True).alias("is_folder"))
    is_pending = F.col("size_bytes").isNull()
    listings = []
    while True:
        entries = materialize(
            pending.mapInArrow(walk, f"{FILES_DDL}, is_folder boolean"), "listing"
        )
        n_pending, *size_stats = entries.agg(
            F.count_if(is_pending), *map(F.expr, SIZE_AGGREGATES)
        ).first()
        listings.append(
            FileListing(entries.filter(~is_pending).drop("is_folder"), *size_stats)
        )
        if not n_pending:
            break
        cores = spark.sparkContext.defaultParallelism
        n_tasks = max(min(n_pending, cores), math.ceil(n_pending / budget))
        pending = entries.filter(is_pending).repartition(n_tasks, "path")
    return FileListing(
        reduce(DataFrame.union, (listing.files for listing in listings)),
        sum(listing.n_files for listing in listings),
        sum(listing.n_bytes for listing in listings),
        max(listing.largest for listing in listings),
    )
