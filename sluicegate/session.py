"""Spark session utilities: setup, shared storage for intermediate data, and job control."""

import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, wait
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sluicegate.filesystem import FileSystem

SHARED_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maximum on-disk input size for which a result is cached on the executors.
MAX_CACHED_BYTES = 1024**3
# Maximum on-disk size per task for the build side of a hash join, which cannot spill.
MAX_HASH_JOIN_BYTES = 1024**2
_IDLE_THRESHOLD_MS = 500

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The sink caches a batch for only a few seconds, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# On a local disk, the default manager spawns several processes for each checkpoint file.
LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Create a session for the CLI. The library also works with any other session."""
    builder = SparkSession.builder.appName("sluicegate")
    if master:
        builder = builder.master(master)
    local_config = LOCAL_DEFAULTS if master and master.startswith("local") else {}
    return builder.config(
        map=SESSION_DEFAULTS | local_config | (config or {})
    ).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory that all executors can access and that survives executor loss.

    On a cluster, it must be set in ``spark.checkpoint.dir``. A local session falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sluicegate-"))
    return sc.getCheckpointDir()


_current_workspace: ContextVar["Workspace | None"] = ContextVar(
    "workspace", default=None
)


class Workspace:
    """Context manager that cleans up the working directories created inside its ``with`` block.

    They are deleted on exit, so a DataFrame that reads one must be consumed by then or passed to
    ``keep``. Only directories allocated by ``new_work_dir`` inside the block are deleted.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> Self:
        self._outer = _current_workspace.get()
        self._token = _current_workspace.set(self)
        return self

    def __exit__(self, *_) -> None:
        _current_workspace.reset(self._token)
        for work_dir in self._folders:
            FileSystem(self._spark, work_dir).delete(work_dir)

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize ``df`` in the enclosing workspace so that it outlives this one."""
        token = _current_workspace.set(self._outer)
        try:
            return materialize(df, label)
        finally:
            _current_workspace.reset(token)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, registered with the current ``Workspace``."""
    work_dir = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    if workspace := _current_workspace.get():
        workspace._folders.append(work_dir)
    return work_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared directory and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss. Upstream shuffle files are
    released immediately instead of at a later garbage collection.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    with configured(spark, {SHUFFLE_CLEANUP_CONF: "true"}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings for the duration of the block."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse across actions, unpersisting on exit. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df``. Sources without statistics count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size()))
    return sum(int(str(size)) for size in sizes)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def as_lookup_table(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a stored table with unique keys, to avoid sorting the other side.

    No hint is added if the table can be broadcast, or if its partitions are too large to hold in
    memory. In the latter case the other side is still sorted.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if (
        fits_broadcast(df)
        or _estimate_input_bytes(df) > n_partitions * MAX_HASH_JOIN_BYTES
    ):
        return df
    return df.hint("shuffle_hash")


def with_size_estimate(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add ``n_bytes`` to the input size estimate of ``df``, for reads that Spark does not track.

    The rows are unchanged. The plan gains a placeholder source of that size, which :func:`held`
    counts and the optimizer prunes.
    """
    placeholder_df = df.sparkSession.range(n_bytes // 8).filter("false").drop("id")
    return df.unionByName(placeholder_df, allowMissingColumns=True)


@contextmanager
def on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Store ``df`` in the shared directory until the block exits. Rows are stored in order."""
    spark = df.sparkSession
    path = new_work_dir(spark, "held")
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        FileSystem(spark, path).delete(path)


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Compute ``df`` once for reuse across actions, with bounded executor storage.

    It is cached if its input is known to be small, and written to the shared directory otherwise.
    """
    persist = cached if _estimate_input_bytes(df) <= MAX_CACHED_BYTES else on_disk
    with persist(df) as persisted_df:
        yield persisted_df


def count_completed_tasks(spark: SparkSession, job_ids: Iterable[int]) -> int:
    """Count the tasks of the given jobs that have succeeded so far."""
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, job_ids))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return sum(stage.numCompletedTasks for stage in stages if stage)


class StallDetector:
    """Detects when a progress value has not changed for ``timeout_ms``."""

    def __init__(self, timeout_ms: int):
        self._seconds = timeout_ms / 1000
        self._progress: object = 0
        self._since = time.monotonic()

    def is_reached(self, progress: object) -> bool:
        if progress != self._progress:
            self._progress, self._since = progress, time.monotonic()
        return time.monotonic() - self._since >= self._seconds


def run_in_background(spark: SparkSession, action: Callable[[], object]) -> Future:
    """Run an action in a thread that inherits the caller's job group and other local properties.

    The thread is a daemon, so a hung action does not block process exit.
    """
    future: Future = Future()

    def run() -> None:
        try:
            future.set_result(action())
        except BaseException as error:
            future.set_exception(error)

    threading.Thread(target=inheritable_thread_target(spark)(run), daemon=True).start()
    return future


def run_until_commit(spark: SparkSession, write: Callable[[], object]) -> Future:
    """Start a write and return its future once it has finished or only its commit remains.

    The write is assumed to be committing when its Spark jobs have finished and no new job has
    started for ``_IDLE_THRESHOLD_MS``.
    """
    sc = spark.sparkContext
    tag = f"write-{uuid.uuid4().hex}"

    def write_with_tag() -> object:
        sc.addJobTag(tag)
        return write()

    future = run_in_background(spark, write_with_tag)
    stall_detector = StallDetector(_IDLE_THRESHOLD_MS)
    while not wait([future], _IDLE_THRESHOLD_MS / 10_000).done:
        job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
        jobs = filter(None, map(sc.statusTracker().getJobInfo, job_ids))
        statuses = [job.status for job in jobs]
        if (
            stall_detector.is_reached(statuses)
            and statuses
            and "RUNNING" not in statuses
        ):
            break
    return future


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, wait for all, then raise the first failure."""
    futures = [run_in_background(spark, action) for action in actions]
    wait(futures)
    for future in futures:
        future.result()


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to use, at least the default parallelism."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, spark.sparkContext.defaultParallelism)
