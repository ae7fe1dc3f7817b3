"""Validated JSON ingestion into tables on Apache Spark, with routing and delivery tracking."""

from sluicegate.failures import NonRetriableError
from sluicegate.operators.acks import reconcile_acks
from sluicegate.operators.backlog import inflight_backlog
from sluicegate.operators.batching import assign_batches, batch_offsets, batch_verdict
from sluicegate.operators.conversion import convert_to_json
from sluicegate.operators.errors import classify_errors, pending_errors
from sluicegate.operators.latency import delivery_stats
from sluicegate.operators.outages import route_outages
from sluicegate.operators.redelivery import drop_redelivered
from sluicegate.operators.routing import requeue, route
from sluicegate.operators.screening import (
    decode_utf8,
    json_shape_gate,
    screen,
    size_guard,
)
from sluicegate.operators.validation import (
    explode_arrays,
    json_wellformed,
    schema_check,
    to_rows,
    validate,
)
from sluicegate.outcomes import Reason, Route
from sluicegate.session import Workspace
from sluicegate.settings import (
    IngestSettings,
    RecoveryPolicy,
    RetryPolicy,
    SettingsError,
)
from sluicegate.sinks.backpressure import ingest_in_slices
from sluicegate.sinks.ingestion import ingest, ingest_whole_batches
from sluicegate.sinks.maintenance import compact, remove_duplicates, replay_dead_letters
from sluicegate.sinks.merge import merge_messages
from sluicegate.sinks.originals import OriginalStore
from sluicegate.sinks.retries import drain_waiting, retry_waiting, settle_writes
from sluicegate.sinks.sink import Sink, write_audit_log, write_dead_letters
from sluicegate.sinks.sink_log import SinkLog
from sluicegate.sinks.tables import CatalogTable, FolderTable, Table, open_table
from sluicegate.sources.broker import from_kafka_records
from sluicegate.sources.csv_files import from_csv_records, read_csv_messages
from sluicegate.sources.files import read_messages, stream_messages, stream_table
from sluicegate.sources.syslog import from_syslog_lines
from sluicegate.sources.xml_files import from_xml_documents, read_xml_messages
from sluicegate.streaming.drop_folder import watch_drop_folder
from sluicegate.streaming.ingestion import ingest_stream, offer_stream, resume_ingest

__all__ = [
    "CatalogTable",
    "FolderTable",
    "IngestSettings",
    "NonRetriableError",
    "OriginalStore",
    "Reason",
    "RecoveryPolicy",
    "RetryPolicy",
    "Route",
    "SettingsError",
    "Sink",
    "SinkLog",
    "Table",
    "Workspace",
    "assign_batches",
    "batch_offsets",
    "batch_verdict",
    "classify_errors",
    "compact",
    "convert_to_json",
    "decode_utf8",
    "delivery_stats",
    "drain_waiting",
    "drop_redelivered",
    "explode_arrays",
    "from_csv_records",
    "from_kafka_records",
    "from_syslog_lines",
    "from_xml_documents",
    "inflight_backlog",
    "ingest",
    "ingest_in_slices",
    "ingest_stream",
    "ingest_whole_batches",
    "json_shape_gate",
    "json_wellformed",
    "merge_messages",
    "offer_stream",
    "open_table",
    "pending_errors",
    "read_csv_messages",
    "read_messages",
    "read_xml_messages",
    "reconcile_acks",
    "remove_duplicates",
    "replay_dead_letters",
    "requeue",
    "resume_ingest",
    "retry_waiting",
    "route",
    "route_outages",
    "schema_check",
    "screen",
    "settle_writes",
    "size_guard",
    "stream_messages",
    "stream_table",
    "to_rows",
    "validate",
    "watch_drop_folder",
    "write_audit_log",
    "write_dead_letters",
]
