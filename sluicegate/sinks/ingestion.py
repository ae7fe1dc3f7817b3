"""Batch ingestion of a messages table: validate, append and route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicegate.operators.batching import (
    assign_batches,
    batch_number,
    batch_verdict,
    assign_queue_positions,
)
from sluicegate.operators.ordered import has_hot_key
from sluicegate.operators.redelivery import deduplicate_messages, repartition_for_dedup
from sluicegate.operators.sink_events import build_sink_events
from sluicegate.operators.validation import validate
from sluicegate.outcomes import Reason
from sluicegate.schemas import DELIVERY_LOG, MESSAGE_KEY
from sluicegate.settings import DEFAULT_SETTINGS, IngestSettings, SettingsError
from sluicegate.sinks.sink import Validator, Sink
from sluicegate.sinks.tables import FolderTable, new_commit_id


def _deliver(
    messages: DataFrame,
    sink: Sink,
    settings: IngestSettings,
    commit_id: str | None,
    validator: Validator,
) -> DataFrame:
    if commit_id:
        return sink.deliver(
            validator(messages, sink.record_schema(), settings), commit_id, settings
        )
    return sink.offer(messages, new_commit_id(), settings, validator).routed


def ingest(
    messages: DataFrame,
    sink: Sink,
    settings: IngestSettings = DEFAULT_SETTINGS,
    commit_id: str | None = None,
) -> DataFrame:
    """Validate messages against the target schema, append the valid ones and route them all.

    Messages are processed independently, and writing to the target needs no shuffle. If the target
    is unavailable, fails or does not acknowledge within the ack timeout, messages are routed to
    ``retry`` or ``failure``; see :meth:`Sink.offer`. With a ``commit_id`` the error is raised
    instead, and repeating the call completes the load idempotently.

    Returns the messages with ``route``, ``reason`` and, if they were validated, a typed ``row``. An
    action on the result reruns validation, so prefer :meth:`Sink.outcomes` for large reports.
    """
    return _deliver(messages, sink, settings, commit_id, validate)


def ingest_whole_batches(
    messages: DataFrame,
    sink: Sink,
    settings: IngestSettings = DEFAULT_SETTINGS,
    commit_id: str | None = None,
) -> DataFrame:
    """Like :func:`ingest`, but accept or reject each batch of a stream atomically.

    Batch results are computed on ids alone and joined back, so content is shuffled only once.
    """
    if settings.split_arrays:
        raise SettingsError(
            "Batches are made of messages, so arrays cannot be split in them"
        )
    return _deliver(messages, sink, settings, commit_id, _validate_by_batch)


def _validate_by_batch(
    messages: DataFrame, schema: StructType, settings: IngestSettings
) -> DataFrame:
    is_skewed = has_hot_key(messages, "stream_id")
    positions = assign_queue_positions(
        validate(messages, schema, settings), "reason", split=is_skewed
    )
    batch_results = batch_verdict(
        positions.withColumn("batch_no", batch_number(settings.batch_size))
    )
    # Invalid messages are revalidated along with the valid ones, to report their bad fields.
    batch_reason = F.when(
        F.col("reason") == Reason.BATCH_REJECTED, F.col("reason")
    ).alias("reason")
    batched = deduplicate_messages(repartition_for_dedup(messages, *MESSAGE_KEY)).join(
        batch_results.select(*MESSAGE_KEY, "batch_no", batch_reason), list(MESSAGE_KEY)
    )
    return validate(batched, schema, settings)


def ingest_with_delivery_log(
    messages: DataFrame,
    sink: Sink,
    delivery_log: FolderTable,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> None:
    """Like :func:`ingest`, but number the batches and record their outcomes in ``delivery_log``.

    The sink's own log has a single stream and one batch per write. This log uses the messages'
    streams and their batches of ``batch_size``, with the same timestamps and causes.
    """
    batched = assign_batches(messages, settings.batch_size)
    routed, report = sink.offer(batched, new_commit_id(), settings)
    if sink.audit_log:
        routed = sink.outcomes(report.commit_id)
    existing_log = delivery_log.create(DELIVERY_LOG).read()
    is_skewed = has_hot_key(messages, "stream_id")
    delivery_log.append(
        build_sink_events(routed, existing_log, report, is_skewed), report.commit_id
    )
