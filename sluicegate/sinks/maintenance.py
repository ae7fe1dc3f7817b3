"""Maintenance jobs for the tables a sink writes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicegate.functions.content import is_json_shaped
from sluicegate.functions.names import quoted_col
from sluicegate.functions.sizes import estimate_row_size
from sluicegate.operators.batching import build_ledger_entries
from sluicegate.operators.ordered import running_sum, with_running_aggregates
from sluicegate.operators.redelivery import count_duplicates
from sluicegate.operators.routing import with_route
from sluicegate.operators.validation import validate
from sluicegate.outcomes import Reason
from sluicegate.schemas import BATCH_LEDGER
from sluicegate.session import Workspace, materialize
from sluicegate.settings import DEFAULT_SETTINGS, IngestSettings
from sluicegate.sinks.sink import Sink, write_audit_log
from sluicegate.sinks.tables import FolderTable

TARGET_FILE_BYTES = 128 * 1024**2


def remove_duplicates(table: FolderTable) -> DataFrame:
    """Deduplicate ``table`` in place and return the distinct rows with their ``n_copies``."""
    distinct_rows = materialize(count_duplicates(table.read()), "distinct-rows")
    table.replace(distinct_rows.drop("n_copies"))
    return distinct_rows


def compact(table: FolderTable, file_bytes: int = TARGET_FILE_BYTES) -> str:
    """Compact a stream's many small commits into a single commit of evenly sized files.

    As measured by :func:`estimate_row_size`, every file but the last is within one row of
    ``file_bytes``. An interrupted compaction neither loses nor duplicates rows, and earlier commit
    ids are still recognized afterwards. Returns the directory that now holds the previous data.
    """
    rows = table.read().withColumn("_size", estimate_row_size(table.schema))
    total_bytes = rows.agg(F.sum("_size")).first()[0] or 0
    # Any ordering works; this one keeps a file's rows together, even with many duplicate rows.
    rows = rows.withColumns(
        {"_table": F.lit(0), "_place": F.monotonically_increasing_id()}
    )
    with Workspace(table.spark):
        with_offsets = with_running_aggregates(
            rows,
            ["_table"],
            ["_place"],
            {"_end": running_sum(F.col("_size"))},
            split=True,
        )
        partition_id = F.expr(f"int((_end - _size) div {file_bytes})")
        repartitioned = with_offsets.repartitionById(
            total_bytes // file_bytes + 1, partition_id
        )
        return table.replace(repartitioned.drop("_size", "_table", "_place", "_end"))


def extend_ledger(
    messages: DataFrame,
    ledger: FolderTable,
    settings: IngestSettings = DEFAULT_SETTINGS,
) -> None:
    """Append the batches of complete days to ``ledger``. Repeating a finished run is a no-op."""
    ledger.append(
        build_ledger_entries(messages, ledger.create(BATCH_LEDGER).read(), settings)
    )


def _with_original_content(sink: Sink, max_bytes: int) -> DataFrame:
    """Return the dead letters, backfilling the JSON of oversized ones that now fit ``max_bytes``."""
    dead_letters = sink.dead_letters.read()
    join_keys = ["path", "modified_at", "byte_offset", "size_bytes"]
    if not (
        sink.originals
        and sink.originals.table.exists()
        and set(join_keys) <= set(dead_letters.columns)
    ):
        return dead_letters
    content = F.col("content")
    originals = sink.originals.contents(max_bytes)
    originals = originals.filter(is_json_shaped(content))
    originals = originals.select(*join_keys, content.alias("_original")).dropDuplicates(
        join_keys
    )
    backfilled = dead_letters.join(originals, join_keys, "left").withColumn(
        "content", F.coalesce(content, "_original")
    )
    return backfilled.select([quoted_col(name) for name in dead_letters.columns])


def replay_dead_letters(
    sink: Sink, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reprocess the sink's dead letters, for example after a schema or permissions fix.

    Those that now pass validation are appended to the target, and the rest stay in the dead-letter
    table. An interrupted or repeated replay does not duplicate rows. Returns each dead letter
    without its content, with ``reason_before`` and its new ``route``, ``reason`` and typed ``row``.

    An oversized JSON file or line is loaded from the originals store if it is now within the size
    limit. Oversized CSV or XML must be restored to a file and read again.
    """
    # Messages that were never converted to JSON, or are still oversized, cannot pass as they are.
    reason = F.col("reason")
    is_still_oversized = (reason == Reason.OVERSIZE) & F.col("content").isNull()
    retained_reason = F.when(
        reason.isin(Reason.BAD_CSV, Reason.BAD_XML) | is_still_oversized, reason
    )
    dead_letters = _with_original_content(sink, settings.max_bytes)
    dead_letters = dead_letters.withColumns(
        {"reason_before": reason, "reason": retained_reason}
    )
    validated = validate(
        dead_letters.drop("bad_fields"), sink.record_schema(), settings
    )
    replayed = materialize(with_route(validated), "replay")

    commit_id = sink.dead_letters.fingerprint(sink.target.schema.json(), settings)
    sink.target.append(
        replayed.filter("reason is null").select(*sink.keep, "row.*"), commit_id
    )
    if sink.audit_log:
        write_audit_log(
            replayed.drop("reason_before", "failed_at"), sink.audit_log, commit_id
        )
    failed = replayed.filter("reason is not null")
    failed = failed.drop("reason_before", "route", "row", "unknown_fields")
    sink.dead_letters.make_room_for(failed).replace(failed)
    return replayed.drop("content")
