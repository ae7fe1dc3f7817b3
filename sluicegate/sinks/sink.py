"""The sink: a target table plus the side tables that track the outcome of every message."""

import logging
import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, wait
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, StructType, VariantType

from sluicegate.failures import WRITE_ERRORS, is_retriable
from sluicegate.functions.names import quoted_col
from sluicegate.functions.sizes import estimate_row_size
from sluicegate.operators.routing import with_route
from sluicegate.operators.screening import ensure_reason_column, ensure_size_column
from sluicegate.operators.validation import validate
from sluicegate.outcomes import Reason, Route
from sluicegate.receipts import (
    SEND_FAILURE_REASONS,
    PullReport,
    RouteCounter,
    PullMetrics,
    Volume,
    utc_now,
)
from sluicegate.session import held, run_in_background, on_disk, run_concurrently
from sluicegate.settings import DEFAULT_SETTINGS, IngestSettings
from sluicegate.sinks.originals import SOURCE_BYTES, OriginalStore
from sluicegate.sinks.sink_log import SinkLog
from sluicegate.sinks.tables import FolderTable, Table

logger = logging.getLogger(__name__)

# Column in the retry table that identifies the write a message originally belonged to.
WRITE_ID_COLUMN = "write_id"
# Dead-letter writes up to this volume are coalesced into one file per reason.
MAX_COALESCED_VOLUME = Volume(n_records=100_000, n_bytes=16 * 1024**2)
# Target volume per task for writes partitioned by reason or target, where each task must sort.
TARGET_TASK_VOLUME = Volume(n_records=250_000, n_bytes=64 * 1024**2)
# Hash partitioning is slightly uneven, so allow a task up to this multiple of the target volume.
MAX_TASK_SKEW_FACTOR = 2

Validator = Callable[[DataFrame, StructType, IngestSettings], DataFrame]

_DELIVERED_PREDICATE = f"route = '{Route.SUCCESS}'"
_FAILED_PREDICATE = f"route = '{Route.FAILURE}'"
_REROUTE_REASONS = (*SEND_FAILURE_REASONS, Reason.SINK_UNAVAILABLE)


class AckTimeoutError(TimeoutError):
    """A write was not acknowledged in time. It keeps running as ``answer`` and may still commit."""

    def __init__(self, commit_id: str, timeout_ms: int, future: Future):
        super().__init__(
            f"The write {commit_id} was not confirmed within {timeout_ms} ms"
        )
        self.answer = future


class DeliveryResult(NamedTuple):
    """A pull's messages with their ``route`` and ``reason``, and the result of the target write."""

    routed: DataFrame
    receipt: PullReport


def _build_dead_letters(routed: DataFrame) -> DataFrame:
    failed_df = routed.filter(_FAILED_PREDICATE).drop(
        "route", "row", "unknown_fields", WRITE_ID_COLUMN
    )
    return failed_df.withColumn("failed_at", F.current_timestamp())


def _build_audit_entries(routed: DataFrame) -> DataFrame:
    delivered_df = routed.filter(_DELIVERED_PREDICATE).drop(
        "content", "route", "reason", "row", "bad_fields"
    )
    return delivered_df.withColumn("delivered_at", F.current_timestamp())


def measure_volume(rows: DataFrame) -> Volume:
    """Return the row count and uncompressed size of ``rows``. Triggers one Spark action."""
    n_records, n_bytes = rows.agg(
        F.count("*"), F.sum(estimate_row_size(rows.schema))
    ).first()
    return Volume(n_records, n_bytes or 0)


def _required_partitions(volume: Volume) -> int:
    n_partitions = max(
        math.ceil(total / per_task)
        for total, per_task in zip(volume, TARGET_TASK_VOLUME)
    )
    return min(n_partitions, volume.n_records)


def _content_partition_keys(rows: DataFrame) -> list[Column]:
    """Return partition keys that match only for duplicate rows in the same input partition."""

    def to_key(field: StructField) -> Column:
        is_hashable = (
            isinstance(field.dataType, AtomicType) and field.dataType != VariantType()
        )
        return (
            quoted_col(field.name)
            if is_hashable
            else quoted_col(field.name).cast("string")
        )

    return [F.spark_partition_id(), *map(to_key, rows.schema)]


def _estimate_largest_partition(
    rows: DataFrame, n_partitions: int, keys: list[Column]
) -> Volume:
    """Estimate the maximum rows and uncompressed bytes per partition when hashing on ``keys``."""
    partition_id = F.pmod(F.hash(*keys), F.lit(n_partitions))
    row_sizes_df = rows.select(
        partition_id.alias("task"), estimate_row_size(rows.schema).alias("size")
    )
    partition_sizes_df = row_sizes_df.groupBy("task").agg(
        F.count("*").alias("n"), F.sum("size").alias("size")
    )
    n_records, n_bytes = partition_sizes_df.agg(F.max("n"), F.max("size")).first()
    return Volume(n_records or 0, n_bytes or 0)


@contextmanager
def in_shares(rows: DataFrame, volume: Volume) -> Iterator[DataFrame]:
    """Repartition persisted ``rows`` by their uncompressed ``volume`` for a partitioned write.

    Spark's own sizing is unsuitable because it sizes tasks by compressed bytes but sorts
    uncompressed data. Round-robin repartitioning is too, because it sorts each partition first.
    Rows are therefore hash partitioned by value, or by position if duplicates would cause skew.
    """
    n_partitions = _required_partitions(volume)
    if n_partitions <= 1:
        yield rows
        return
    keys = _content_partition_keys(rows)
    if (
        n_partitions <= MAX_TASK_SKEW_FACTOR
        or _required_partitions(_estimate_largest_partition(rows, n_partitions, keys))
        <= MAX_TASK_SKEW_FACTOR
    ):
        yield rows.repartition(n_partitions, *keys)
        return
    # Row order must be deterministic across task retries, or rows would be lost.
    with on_disk(rows) as materialized_df:
        yield materialized_df.repartition(n_partitions, F.monotonically_increasing_id())


def _write_dead_letters(
    dead_letters_df: DataFrame,
    volume: Volume,
    table: FolderTable,
    commit_id: str | None,
) -> bool:
    """Append dead letters, repartitioning large writes and coalescing small ones to avoid tiny files."""
    if all(total <= limit for total, limit in zip(volume, MAX_COALESCED_VOLUME)):
        return table.append(dead_letters_df.hint("rebalance", "reason"), commit_id)
    with in_shares(dead_letters_df, volume) as repartitioned_df:
        return table.append(repartitioned_df, commit_id)


def write_dead_letters(
    routed: DataFrame,
    table: FolderTable,
    commit_id: str | None = None,
    volume: Volume | None = None,
) -> bool:
    """Write the messages routed to ``failure`` byte for byte, partitioned by reason.

    Each task handles about ``TARGET_TASK_VOLUME``, regardless of input partitioning, duplicates or
    compression. This requires persisting and measuring them first, unless ``volume`` is given.

    Returns True if a write ran, or False if the table already has the commit.
    """
    dead_letters_df = _build_dead_letters(routed)
    table.make_room_for(dead_letters_df, ["reason"])
    if commit_id and table.has_commit(commit_id):
        return False
    if volume:
        return _write_dead_letters(dead_letters_df, volume, table, commit_id)
    with held(dead_letters_df) as persisted_df:
        return _write_dead_letters(
            persisted_df, measure_volume(persisted_df), table, commit_id
        )


def write_audit_log(
    routed: DataFrame, table: FolderTable, commit_id: str | None = None
) -> None:
    """Write the metadata of delivered messages, without their content, to the audit log."""
    audit_df = _build_audit_entries(routed)
    table.make_room_for(audit_df).append(audit_df, commit_id)


def _write_pending_retries(
    routed: DataFrame, table: FolderTable, commit_id: str
) -> bool:
    pending_df = routed.filter(f"not ({_DELIVERED_PREDICATE} or {_FAILED_PREDICATE})")
    # A message's source file may no longer exist by the time it is retried.
    pending_df = pending_df.drop("row", "bad_fields", "unknown_fields", SOURCE_BYTES)
    return table.make_room_for(pending_df).append(pending_df, commit_id)


def _reason_for_error(error: Exception) -> str:
    if not is_retriable(error):
        return Reason.NON_RETRIABLE
    return Reason.ACK_TIMEOUT if isinstance(error, TimeoutError) else Reason.TRANSIENT


@dataclass(frozen=True)
class Sink:
    """Writes validated messages to a target table and its side tables.

    Each write to the target has its own timeout, the ``ack_timeout_ms`` setting, measured from the
    end of the send phase. Reading and validating the messages have no time limit.

    Attributes:
        target: Receives the typed row of every ``success``. Must exist, and defines the schema.
        dead_letters: Receives the full message of every ``failure``.
        waiting: The retry table. Receives the full messages that are pending retry.
        audit_log: If set, receives every ``success`` without its content.
        keep: Message columns, such as an id, written to the target alongside the record's fields.
        log: If set, records every pull and tracks whether the target has ever been reached.
        originals: If set, receives the raw bytes of failed files and records too large for a row.
    """

    target: Table
    dead_letters: FolderTable
    waiting: FolderTable
    audit_log: FolderTable | None = None
    keep: tuple[str, ...] = ()
    log: SinkLog | None = None
    originals: OriginalStore | None = None

    @classmethod
    def with_stores_in(
        cls,
        spark: SparkSession,
        folder: str,
        target: Table,
        *,
        audit: bool = True,
        keep: tuple[str, ...] = (),
        all_originals: bool = False,
    ) -> Self:
        """Build a sink with its side tables under ``folder``. They are created on first use."""
        return cls(
            target,
            dead_letters=FolderTable(spark, f"{folder}/dead_letters"),
            waiting=FolderTable(spark, f"{folder}/waiting"),
            audit_log=FolderTable(spark, f"{folder}/audit_log") if audit else None,
            keep=keep,
            log=SinkLog(spark, f"{folder}/sink_log"),
            originals=OriginalStore(
                spark, f"{folder}/originals", keeps_all=all_originals
            ),
        )

    def record_schema(self) -> StructType:
        """Return the expected record schema. Raises if the target cannot be opened."""
        return StructType(
            [field for field in self.target.open() if field.name not in self.keep]
        )

    def open(self, validated_df: DataFrame) -> DataFrame:
        """Prepare the side tables for ``validated_df`` and return the input for :meth:`store`.

        The result has a ``route`` column, and null content where the typed row replaces it. An
        incompatible side table raises here, before anything is written to the target.
        """
        content = F.expr(f"case when not ({_DELIVERED_PREDICATE}) then content end")
        routed = with_route(validated_df).withColumn("content", content)
        self.dead_letters.make_room_for(_build_dead_letters(routed), ["reason"])
        if self.audit_log:
            self.audit_log.make_room_for(_build_audit_entries(routed))
        return routed

    def store(
        self,
        routed: DataFrame,
        commit_id: str,
        settings: IngestSettings = DEFAULT_SETTINGS,
    ) -> PullReport:
        """Write the persisted result of :meth:`open`. Raises if a write fails or times out.

        The audit log is written after the target, so it never lists an uncommitted row. If any
        write fails, retrying with the same commit id completes the remaining writes.
        """
        receipt = self._send(routed, commit_id, settings)
        if isinstance(receipt.error, AckTimeoutError):
            receipt.tally = RouteCounter(routed).tally(was_written=False)
        if receipt.error:
            self._record(receipt)
            raise receipt.error
        self._complete(routed, receipt)
        return receipt

    def deliver(
        self,
        validated_df: DataFrame,
        commit_id: str,
        settings: IngestSettings = DEFAULT_SETTINGS,
    ) -> DataFrame:
        """Append valid messages to the target, write the side tables, and return routed messages.

        Raises if a write fails, so the caller can retry with the same commit id.
        """
        with held(self.open(validated_df)) as routed:
            self.store(routed, commit_id, settings)
        return with_route(validated_df)

    def offer(
        self,
        messages_df: DataFrame,
        commit_id: str,
        settings: IngestSettings = DEFAULT_SETTINGS,
        validator: Validator = validate,
        persist: Callable[[DataFrame], AbstractContextManager[DataFrame]] = held,
    ) -> DeliveryResult:
        """Process one pull: reopen the target, validate, append, and route by the write's outcome.

        - If the target cannot be reopened, the whole pull goes to ``retry`` unvalidated. A sink
          that has never reached its target raises instead, as that is likely a misconfiguration.
        - If the write fails, valid messages go to ``retry`` when the error is transient, and to
          ``failure`` otherwise.
        - If the write times out, they go to ``retry`` and the write is not cancelled; see
          :func:`sluicegate.sinks.retries.settle_writes`.

        A pull that has already been rerouted this way is not resent under the same commit id.

        ``persist`` keeps the validated messages for reuse across writes. If ``validator`` returns
        rows that are already materialized, pass ``nullcontext`` to avoid a second copy.
        """
        receipt = PullReport(commit_id, reason=self._earlier_diversion(commit_id))
        if receipt.reason != Reason.SINK_UNAVAILABLE:
            try:
                schema = self.record_schema()
            except WRITE_ERRORS as error:
                if (
                    receipt.reason
                    or not self.log
                    or self.log.state().channel_id is None
                ):
                    raise
                receipt = PullReport(
                    commit_id, reason=Reason.SINK_UNAVAILABLE, error=error
                )
        if receipt.reason == Reason.SINK_UNAVAILABLE:
            return self._divert(
                ensure_reason_column(ensure_size_column(messages_df)), receipt
            )

        validated_df = validator(messages_df, schema, settings)
        if not receipt.reason:
            with persist(self.open(validated_df)) as routed:
                receipt = self._send(routed, commit_id, settings)
                if not receipt.error:
                    self._complete(routed, receipt)
                    return DeliveryResult(with_route(validated_df), receipt)
        return self._divert(validated_df, receipt)

    def outcomes(self, commit_id: str | None = None) -> DataFrame:
        """Read back every message processed so far with its ``route`` and ``reason``.

        Successes come from the audit log, or from the target if there is none. Passing a
        ``commit_id`` requires folder tables and returns only that pull's messages, excluding any
        whose table has been rewritten since.
        """

        def read_table(table: Table) -> DataFrame:
            if commit_id is None:
                return table.read()
            return table.read(
                [commit_id, *(f"{commit_id}-{reason}" for reason in _REROUTE_REASONS)]
            )

        null_reason = F.lit(None).cast("string")
        delivered_df = read_table(self.audit_log or self.target)
        outcomes_df = delivered_df.withColumns(
            {"route": F.lit(Route.SUCCESS), "reason": null_reason}
        )
        if self.dead_letters.exists():
            failed_df = read_table(self.dead_letters).withColumn(
                "route", F.lit(Route.FAILURE)
            )
            outcomes_df = outcomes_df.unionByName(failed_df, allowMissingColumns=True)
        if self.waiting.exists():
            outcomes_df = outcomes_df.unionByName(
                read_table(self.waiting), allowMissingColumns=True
            )
        return outcomes_df

    def _earlier_diversion(self, commit_id: str) -> str | None:
        for reason in _REROUTE_REASONS:
            side_tables = (self.dead_letters, self.waiting)
            if any(table.has_commit(f"{commit_id}-{reason}") for table in side_tables):
                return reason
        return None

    def _send(
        self, routed: DataFrame, commit_id: str, settings: IngestSettings
    ) -> PullReport:
        """Write to the target, collecting per-route counts, and await the ack until the timeout."""
        receipt = PullReport(commit_id)
        counter = RouteCounter(routed)
        try:
            target_df = (
                counter.rows().filter(_DELIVERED_PREDICATE).select(*self.keep, "row.*")
            )
            confirmations = self.target.send(target_df, commit_id)
            receipt.sent_at = utc_now()
            for confirm in confirmations:
                future = run_in_background(routed.sparkSession, confirm)
                if not wait([future], settings.ack_timeout_ms / 1000).done:
                    raise AckTimeoutError(commit_id, settings.ack_timeout_ms, future)
                future.result()
        except WRITE_ERRORS as error:
            receipt.reason, receipt.error = _reason_for_error(error), error
        receipt.answered_at = utc_now()
        if not receipt.error:
            receipt.tally = counter.tally(was_written=bool(confirmations))
        return receipt

    def _complete(self, routed: DataFrame, receipt: PullReport) -> None:
        try:
            self._account_for(routed, receipt.tally, receipt.commit_id)
            self._record(receipt)
        except WRITE_ERRORS as error:
            hint = f"The target has these rows. Repeat the load with commit id {receipt.commit_id}"
            error.add_note(hint)
            raise

    def _account_for(
        self, routed: DataFrame, metrics: PullMetrics, commit_id: str
    ) -> None:
        """Write the side tables concurrently, skipping any that would receive no rows."""
        routes, writes = set(metrics.routes), []
        if Route.FAILURE in routes:
            failed_volume = metrics.dead_letters
            writes.append(
                partial(
                    write_dead_letters,
                    routed,
                    self.dead_letters,
                    commit_id,
                    failed_volume,
                )
            )
        if routes - {Route.SUCCESS, Route.FAILURE}:
            writes.append(
                partial(_write_pending_retries, routed, self.waiting, commit_id)
            )
        if self.audit_log and Route.SUCCESS in routes:
            writes.append(partial(write_audit_log, routed, self.audit_log, commit_id))
        if self.originals and self.originals.has_use_for(routed, metrics):
            writes.append(partial(self.originals.keep, routed, commit_id, metrics))
        run_concurrently(routed.sparkSession, *writes)

    def _divert(self, messages_df: DataFrame, receipt: PullReport) -> DeliveryResult:
        """Reroute messages that have no reason yet using the receipt's, then write the side tables."""
        is_non_retriable = receipt.reason == Reason.NON_RETRIABLE
        should_reroute = F.expr(_DELIVERED_PREDICATE)
        route = Route.FAILURE if is_non_retriable else Route.RETRY
        column_updates = {
            "route": F.when(should_reroute, route).otherwise(F.col("route")),
            "reason": F.when(should_reroute, receipt.reason).otherwise(F.col("reason")),
        }
        if "row" in messages_df.columns:
            column_updates["row"] = F.when(~should_reroute, F.col("row"))
        write_id_update = {WRITE_ID_COLUMN: F.when(should_reroute, receipt.commit_id)}
        rerouted_df = with_route(messages_df).withColumns(
            column_updates | write_id_update
        )

        commit_id = f"{receipt.commit_id}-{receipt.reason}"
        with held(rerouted_df) as routed:
            counter = RouteCounter(routed)
            if is_non_retriable:
                receipt.tally = counter.tally(was_written=False)
                write_dead_letters(
                    routed, self.dead_letters, commit_id, receipt.tally.dead_letters
                )
            else:
                was_written = _write_pending_retries(
                    counter.rows(), self.waiting, commit_id
                )
                receipt.tally = counter.tally(was_written)
            self._account_for(routed, receipt.tally, commit_id)
        if receipt.error:
            logger.error(
                "The pull %s goes to %s: %s", receipt.commit_id, route, receipt.error
            )
            self._record(receipt)
        return DeliveryResult(rerouted_df.drop(WRITE_ID_COLUMN), receipt)

    def _record(self, receipt: PullReport) -> None:
        """Log the pull. If its write timed out, also log the result once the write completes."""
        if not self.log:
            return
        lane = self.log.record(receipt)
        if isinstance(receipt.error, AckTimeoutError) and receipt.tally.sent.n_records:
            log_late_result = partial(
                self.log.record_late_answer, receipt.commit_id, lane
            )
            receipt.error.answer.add_done_callback(
                lambda future: log_late_result(future.exception())
            )
