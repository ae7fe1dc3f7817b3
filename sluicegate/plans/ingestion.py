"""Jobs that ingest messages into a table.

Each job writes under ``output_dir``, by default a new subdirectory of the shared work directory,
and never modifies its input. Unless noted otherwise, results are read back from the written output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from sluicegate.functions.content import get_attribute
from sluicegate.functions.sizes import compact_key
from sluicegate.operators.conversion import convert_to_json
from sluicegate.operators.pulls import get_pending_retries
from sluicegate.operators.redelivery import deduplicate_messages, repartition_for_dedup
from sluicegate.operators.routing import with_route
from sluicegate.operators.validation import validate
from sluicegate.plans.inputs import (
    EVENT_COLUMNS,
    copy_table,
    create_sink,
    resolve_output_dir,
    read_table,
    read_tables,
)
from sluicegate.schemas import MESSAGE_KEY, SCAN_FINDINGS, SECURITY_EVENTS
from sluicegate.session import held, materialize
from sluicegate.settings import IngestSettings
from sluicegate.sinks import ingestion, lanes
from sluicegate.sinks import sink as stores
from sluicegate.sinks.backpressure import ingest_in_slices
from sluicegate.sinks.merge import merge_messages
from sluicegate.sinks.retries import drain_waiting, ingest_with_retries
from sluicegate.sinks.sink import Sink
from sluicegate.sinks.tables import CatalogTable, FolderTable, new_commit_id
from sluicegate.sources.broker import as_kafka_records, from_kafka_records
from sluicegate.sources.envelope import union_sources
from sluicegate.sources.syslog import from_syslog_lines


def _ingest_into_event_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, audit: bool
) -> Sink:
    base_dir = resolve_output_dir(spark, output_dir)
    messages, events = read_tables(spark, data_dir, "messages", "security_events")
    sink = Sink.with_stores_in(
        spark, base_dir, copy_table(events, f"{base_dir}/target"), audit=audit
    )
    ingestion.ingest(messages, sink)
    return sink


def ingest_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the queue into a copy of the event table, and return each message's route."""
    sink = _ingest_into_event_table(spark, data_dir, output_dir, audit=True)
    return sink.outcomes().select(
        *MESSAGE_KEY, "stream_id", "size_bytes", "route", "reason"
    )


def append_security_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the queue's valid events to a copy of the event table, and return that copy."""
    return _ingest_into_event_table(
        spark, data_dir, output_dir, audit=False
    ).target.read()


def ingest_catalog_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the queue into a copy of the event table that is referenced only by catalog name.

    The completed load is then resubmitted, which adds no rows because the write is idempotent.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    messages, events = read_tables(spark, data_dir, "messages", "security_events")
    catalog = spark.catalog
    table_name = f"{catalog.currentCatalog()}.{catalog.currentDatabase()}.events_{new_commit_id()}"
    CatalogTable(spark, table_name).create(
        events.schema, path=f"{base_dir}/target"
    ).append(events)

    sink = Sink.with_stores_in(
        spark, base_dir, CatalogTable(spark, table_name), audit=False
    )
    for _ in range(2):
        sink.offer(messages, "queue")
    return sink.target.read()


def ingest_with_backpressure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drain the queue in slices capped by records and bytes, and return each message's slice."""
    base_dir = resolve_output_dir(spark, output_dir)
    sink = create_sink(spark, base_dir, audit=True)
    ingest_in_slices(
        read_table(spark, data_dir, "messages"), sink, f"{base_dir}/progress"
    )
    output_cols = ("stream_id", "slice_no", "size_bytes", "route", "reason")
    return sink.outcomes().select(*MESSAGE_KEY, *output_cols)


def retry_waiting_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load pending retries into the retry store, drain it, and return each message's final outcome.

    The store is then drained a second time, which is a no-op.
    """
    passthrough_ddl = "record_id bigint, attempt int, n_offers int"
    base_dir = resolve_output_dir(spark, output_dir)
    sink = create_sink(spark, base_dir, keep=passthrough_ddl)
    messages, pulls, delivery_log = read_tables(
        spark, data_dir, "messages", "pulls", "delivery_log"
    )
    pending_df = get_pending_retries(messages, pulls, delivery_log)
    sink.waiting.make_room_for(pending_df).append(pending_df, "initial")
    for _ in range(2):
        drain_waiting(sink, delivery_log)
    return sink.outcomes().select(*sink.keep, "route", "reason", *EVENT_COLUMNS)


def landed_events_by_severity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the queue into a new table, and count the stored events by severity and event type."""
    sink = create_sink(spark, resolve_output_dir(spark, output_dir))
    ingestion.ingest(read_table(spark, data_dir, "messages"), sink)
    return (
        sink.target.read()
        .groupBy("severity", "event_type")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct(compact_key(F.col("asset_id"))).alias("n_assets"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def ingest_whole_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest in all-or-nothing batches, and return each message's batch, route and reason."""
    sink = create_sink(spark, resolve_output_dir(spark, output_dir), audit=True)
    ingestion.ingest_whole_batches(read_table(spark, data_dir, "messages"), sink)
    return sink.outcomes().select(
        *MESSAGE_KEY, "stream_id", "batch_no", "route", "reason"
    )


def ingest_by_settings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest with per-stream settings, recording streams that cannot start in ``stalled_lanes``."""
    base_dir = resolve_output_dir(spark, output_dir)
    messages, settings = read_tables(spark, data_dir, "messages", "stream_settings")
    stalled_df = lanes.stalled_lanes(messages, settings)
    FolderTable(spark, f"{base_dir}/stalled_lanes").create(stalled_df.schema).append(
        stalled_df
    )
    targets = lanes.TargetTables(spark, f"{base_dir}/targets", SECURITY_EVENTS)
    sink = lanes.ingest_by_settings(messages, settings, targets, base_dir)
    return sink.outcomes().select(
        *MESSAGE_KEY, "stream_id", "target", "route", "reason"
    )


def ingest_with_retry_loop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each record, retrying while its stream is down, and return its final outcome."""
    sink = create_sink(spark, resolve_output_dir(spark, output_dir), audit=True)
    ingest_with_retries(*read_tables(spark, data_dir, "messages", "delivery_log"), sink)
    return sink.outcomes().select(
        "record_id", "n_offers", "settled_at", "route", "reason"
    )


def merge_new_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the records that have no delivery receipt yet, and report each record's outcome.

    The merge is then rerun to verify idempotency. The job fails if the rerun writes to the target.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    messages, existing_receipts = read_tables(spark, data_dir, "messages", "receipts")
    sink = create_sink(spark, base_dir, keep="record_id bigint")
    receipts_table = copy_table(existing_receipts, f"{base_dir}/receipts")
    report = merge_messages(messages, sink, receipts_table)
    commits_before_rerun = sink.target.commit_ids()
    merge_messages(messages, sink, receipts_table)
    if sink.target.commit_ids() != commits_before_rerun:
        raise RuntimeError("The second merge of the same messages wrote to the target")
    return report


def write_dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dead-letter the queue's invalid messages by reason, and return them with a content hash."""
    dead_letters = FolderTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/dead_letters"
    )
    validated_df = validate(read_table(spark, data_dir, "messages"), SECURITY_EVENTS)
    stores.write_dead_letters(with_route(validated_df), dead_letters)
    return dead_letters.read().selectExpr(
        *MESSAGE_KEY,
        "stream_id",
        "reason",
        "size_bytes",
        "sha2(content, 256) as content_sha256",
        "if(attributes is null, 0, size(attributes)) as n_attributes",
    )


def write_audit_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the queue with an audit log and a delivery log, and return the audit entries."""
    base_dir = resolve_output_dir(spark, output_dir)
    sink = create_sink(spark, base_dir, audit=True)
    delivery_log = FolderTable(spark, f"{base_dir}/delivery_log")
    ingestion.ingest_with_delivery_log(
        read_table(spark, data_dir, "messages"), sink, delivery_log
    )
    return sink.audit_log.read().select(
        *MESSAGE_KEY,
        "stream_id",
        "batch_no",
        "size_bytes",
        get_attribute("mime.type").alias("mime_type"),
        get_attribute("producer").alias("producer"),
    )


def ingest_all_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the queue, topic archive and syslog lines into one table, and count the outcomes."""
    messages = union_sources(
        queue=read_table(spark, data_dir, "messages"),
        topic=from_kafka_records(
            as_kafka_records(read_table(spark, data_dir, "topic_records"))
        ),
        syslog=from_syslog_lines(read_table(spark, data_dir, "syslog_lines")),
    )
    sink = create_sink(spark, resolve_output_dir(spark, output_dir), audit=True)
    ingestion.ingest(messages, sink)
    return (
        sink.outcomes()
        .groupBy("source", F.coalesce("reason", "route").alias("outcome"))
        .agg(F.count("*").alias("n_messages"))
    )


def ingest_syslog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest syslog lines as events, and return each line's route and stored row."""
    passthrough_ddl = "line_id bigint, converted boolean"
    sink = create_sink(
        spark, resolve_output_dir(spark, output_dir), keep=passthrough_ddl
    )
    ingestion.ingest(
        from_syslog_lines(read_table(spark, data_dir, "syslog_lines")), sink
    )
    return sink.outcomes().select(
        "line_id", "converted", "route", "reason", *EVENT_COLUMNS
    )


def ingest_scan_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest nested scan reports into a typed table, and return its rows flattened."""
    sink = create_sink(
        spark,
        resolve_output_dir(spark, output_dir),
        SCAN_FINDINGS,
        keep="record_id bigint",
    )
    ingestion.ingest(read_table(spark, data_dir, "scan_reports"), sink)
    return (
        sink.target.read()
        .withColumn("entries", F.sort_array(F.map_entries("meta")))
        .selectExpr(
            "record_id",
            "finding_id",
            "score",
            "found_on",
            "urgent",
            "asset.id as asset_id",
            "asset.zone as asset_zone",
            "tags",
            "entries.key as meta_keys",
            "entries.value as meta_values",
        )
    )


def ingest_array_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest with arrays exploded into records, and return each record's route and stored row."""
    passthrough_ddl = "record_id bigint, attempt int, element_no int"
    sink = create_sink(
        spark, resolve_output_dir(spark, output_dir), keep=passthrough_ddl
    )
    messages = deduplicate_messages(
        repartition_for_dedup(read_table(spark, data_dir, "messages"), *MESSAGE_KEY)
    )
    ingestion.ingest(messages, sink, IngestSettings(split_arrays=True))
    return sink.outcomes().select(*sink.keep, "route", "reason", *EVENT_COLUMNS)


def ingest_ignoring_unknown_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest while tolerating schema drift, and return each stored row with its ignored fields.

    The target table stores no message ids, so the result is built from the routed messages at
    write time instead of being read back.
    """
    sink = create_sink(spark, resolve_output_dir(spark, output_dir))
    messages = deduplicate_messages(
        repartition_for_dedup(read_table(spark, data_dir, "messages"), *MESSAGE_KEY)
    )
    validated_df = validate(
        messages, sink.record_schema(), IngestSettings(unknown_fields="ignore")
    )
    with held(sink.open(validated_df)) as routed_df:
        sink.store(routed_df, new_commit_id())
        stored_df = routed_df.filter("reason is null")
        report = stored_df.selectExpr(
            *MESSAGE_KEY, "unknown_fields as ignored_fields", "row.*"
        )
        return materialize(report, "ignored-fields")


def _with_ltz_timestamps(schema: StructType) -> StructType:
    """Replace top-level ``TimestampNTZType`` with ``TimestampType``, which the sink reads as UTC."""
    return StructType(
        [
            (
                StructField(f.name, TimestampType())
                if f.dataType == TimestampNTZType()
                else f
            )
            for f in schema
        ]
    )


def ingest_typed_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the ``events`` table to JSON, ingest it into a new table, and return that table."""
    events = read_table(spark, data_dir, "events")
    sink = create_sink(
        spark,
        resolve_output_dir(spark, output_dir),
        _with_ltz_timestamps(events.schema),
    )
    ingestion.ingest(convert_to_json(events), sink)
    return sink.target.read()
