"""Start ``foreachBatch`` queries with stable commit ids and restart them on transient failures."""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sluicegate.failures import WRITE_ERRORS, is_retriable
from sluicegate.session import (
    StallDetector,
    Workspace,
    cached,
    configured,
    count_completed_tasks,
    run_in_background,
)
from sluicegate.settings import DEFAULT_RECOVERY, RecoveryPolicy
from sluicegate.sources.folder_stream import has_folder_source

logger = logging.getLogger(__name__)

QUERY_ID_PROPERTY = "sql.streaming.queryId"
POLL_SECONDS = 0.05
# Use off-heap RocksDB state with changelog checkpointing unless the session overrides it.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
    skip_empty: bool = True,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, commit_id)`` on each non-empty micro-batch.

    The batch is cached so it can be written to several tables. Its commit id is stable across
    replays after a crash and unique across checkpoints. With an ``interval`` such as
    ``"5 seconds"``, the query runs until stopped; otherwise it stops once the input is drained.

    If ``write_batch`` always consumes the whole batch and handles empty ones, set
    ``skip_empty=False`` to avoid an extra pass over the data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            QUERY_ID_PROPERTY
        )
        if not query_id:
            raise RuntimeError("The micro-batch does not say which query it belongs to")
        with Workspace(batch_df.sparkSession), cached(batch_df):
            # count() also forces stateful operators to run on a replay, where writes may be no-ops.
            if not skip_empty or batch_df.count():
                write_batch(batch_df, f"{query_id}-{batch_id:012d}")

    # Spark cannot drain a Python data source with availableNow, so stop such queries manually.
    needs_manual_stop = not interval and has_folder_source(stream_df)
    trigger_interval = "0 seconds" if needs_manual_stop else interval
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    spark = stream_df.sparkSession
    missing_conf = {
        name: value
        for name, value in STATE_DEFAULTS.items()
        if not spark.conf.get(name, None)
    }
    with configured(spark, missing_conf):
        query = writer.trigger(**trigger).foreachBatch(process_batch).start()
    if needs_manual_stop:
        run_in_background(spark, query.processAllAvailable).add_done_callback(
            lambda _: query.stop()
        )
    return query


def parse_batch_number(commit_id: str) -> int:
    """Extract the micro-batch number from a commit id generated by :func:`start_foreach_batch`."""
    return int(commit_id.rpartition("-")[2])


def _count_finished_tasks(query: StreamingQuery) -> int:
    spark = SparkSession.active()
    job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))
    return count_completed_tasks(spark, job_ids)


def _await_recovery(query: StreamingQuery, timeout_ms: int) -> None:
    """Wait until a restarted query completes a micro-batch or becomes idle.

    There is no overall time limit; this times out only if no task completes for ``timeout_ms``.
    """
    stall_detector = StallDetector(timeout_ms)
    while query.isActive and not query.recentProgress:
        if query.status["message"].startswith("Waiting"):
            return
        if stall_detector.is_reached(_count_finished_tasks(query)):
            raise TimeoutError(
                f"The restarted stream made no progress for {timeout_ms} ms"
            )
        time.sleep(POLL_SECONDS)


def run_with_recovery(
    start_query: Callable[[], StreamingQuery], policy: RecoveryPolicy = DEFAULT_RECOVERY
) -> int:
    """Run the query from ``start_query`` until it terminates, restarting on transient failures.

    Non-retriable failures, and any failure of the initial start, are raised immediately. A
    successful micro-batch resets the retry count. Returns the number of restarts.
    """
    query: StreamingQuery | None = start_query()
    restarts = consecutive_failures = 0
    while True:
        try:
            if query is None:
                query = start_query()
                _await_recovery(query, policy.timeout_ms)
            query.awaitTermination()
            return restarts
        except WRITE_ERRORS as error:
            if query and any(
                progress.numInputRows for progress in query.recentProgress
            ):
                consecutive_failures = 0
            consecutive_failures += 1
            if not is_retriable(error) or consecutive_failures > policy.retries:
                raise
            # Log only the first line; Spark has already logged the full error and query plan.
            summary = str(error).partition("\n")[0]
            logger.warning(
                "Restart %d of %d after: %s",
                consecutive_failures,
                policy.retries,
                summary,
            )
        finally:
            if query:
                query.stop()
        query = None
        restarts += 1
        time.sleep(policy.backoff_ms / 1000)
