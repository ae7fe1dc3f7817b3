"""Streaming ingestion.

Messages are written exactly once across restarts and crashes. The only exception is a catalog
table without a ``commit_id`` column; see :class:`sluicegate.sinks.tables.CatalogTable`.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluicegate.operators.redelivery import drop_redelivered, deduplicate_within_batches
from sluicegate.operators.validation import validate
from sluicegate.settings import (
    DEFAULT_RECOVERY,
    DEFAULT_SETTINGS,
    IngestSettings,
    RecoveryPolicy,
)
from sluicegate.sinks.sink import Sink
from sluicegate.sinks.tables import FolderTable
from sluicegate.sources.broker import RECORD_KEY, from_kafka_records
from sluicegate.streaming.metrics import BATCH_METRICS_DDL, compute_batch_metrics
from sluicegate.streaming.runner import run_with_recovery, start_foreach_batch


def ingest_stream(
    messages_df: DataFrame,
    sink: Sink,
    checkpoint: str,
    settings: IngestSettings = DEFAULT_SETTINGS,
    *,
    interval: str | None = None,
    metrics: FolderTable | None = None,
) -> StreamingQuery:
    """Start ingesting a stream of messages. Fails fast if the target cannot be opened.

    A failed or timed-out write stops the query before the micro-batch is committed, so no data is
    lost. If ``metrics`` is set, one row is appended to it per micro-batch. See
    :func:`start_foreach_batch` for ``interval``.
    """
    if metrics:
        metrics.create(BATCH_METRICS_DDL)
        # In a streaming query, current_timestamp() is the start time of the micro-batch.
        messages_df = messages_df.withColumn("pulled_at", F.current_timestamp())
    routed_df = sink.open(validate(messages_df, sink.record_schema(), settings))

    def write_batch(batch_df: DataFrame, commit_id: str) -> None:
        receipt = sink.store(batch_df, commit_id, settings)
        committed_at = datetime.now(UTC)
        if metrics and receipt.tally.routes:
            metrics.append(
                compute_batch_metrics(batch_df, receipt.answered_at, committed_at),
                commit_id,
            )

    return start_foreach_batch(
        routed_df, write_batch, checkpoint, interval, skip_empty=False
    )


def offer_stream(
    messages_df: DataFrame,
    sink: Sink,
    checkpoint: str,
    settings: IngestSettings = DEFAULT_SETTINGS,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`ingest_stream`, but for sources that cannot pause while the target is unhealthy.

    The query keeps running through outages, write failures and timeouts. Each micro-batch is one
    call to :meth:`Sink.offer`, so its messages may be queued for retry. Only retry them while the
    query is stopped, because retrying rewrites the retry store.
    """
    sink.record_schema()
    return start_foreach_batch(
        messages_df, partial(sink.offer, settings=settings), checkpoint, interval
    )


def resume_ingest(
    messages_df: DataFrame,
    sink: Sink,
    checkpoint: str,
    settings: IngestSettings = DEFAULT_SETTINGS,
    recovery: RecoveryPolicy = DEFAULT_RECOVERY,
    *,
    interval: str | None = None,
) -> int:
    """Run :func:`ingest_stream` from its checkpoint to completion, retrying transient failures.

    Returns the number of restarts.
    """
    return run_with_recovery(
        lambda: ingest_stream(
            messages_df, sink, checkpoint, settings, interval=interval
        ),
        recovery,
    )


def ingest_topics(
    records_df: DataFrame,
    sink: Sink,
    checkpoint: str,
    settings: IngestSettings = DEFAULT_SETTINGS,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Start ingesting a stream of Kafka records, deduplicating any that are read more than once."""
    deduplicated_df = deduplicate_within_batches(
        records_df, *RECORD_KEY
    ).dropDuplicates(list(RECORD_KEY))
    messages_df = from_kafka_records(deduplicated_df)
    return ingest_stream(messages_df, sink, checkpoint, settings, interval=interval)


def forward_deduplicated(
    messages_df: DataFrame,
    output_table: FolderTable,
    checkpoint: str,
    *,
    within: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start appending messages to ``output_table``, deduplicated by ``record_id``.

    Messages are neither validated nor transformed. See :func:`drop_redelivered` for ``within``.
    """
    output_table.create(messages_df.schema)
    deduplicated_df = drop_redelivered(messages_df, within=within)
    return start_foreach_batch(
        deduplicated_df, output_table.append, checkpoint, interval
    )
