"""Retry loops that redeliver messages until they succeed or exhaust their attempts."""

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicegate.failures import WRITE_ERRORS, is_retriable
from sluicegate.functions.times import add_millis
from sluicegate.operators.ordered import has_hot_key
from sluicegate.operators.outages import with_lane_state
from sluicegate.operators.redelivery import drop_redelivered
from sluicegate.operators.routing import requeue
from sluicegate.operators.validation import validate
from sluicegate.outcomes import LogKind, Reason, Route
from sluicegate.receipts import PullReport
from sluicegate.schemas import MESSAGE_KEY
from sluicegate.session import Workspace, new_work_dir
from sluicegate.settings import (
    DEFAULT_RETRY,
    DEFAULT_SETTINGS,
    IngestSettings,
    RetryPolicy,
    SettingsError,
)
from sluicegate.sinks.ingestion import ingest
from sluicegate.sinks.sink import WRITE_ID_COLUMN, Sink
from sluicegate.sinks.tables import FolderTable, new_commit_id

logger = logging.getLogger(__name__)

_RETRY_KEY = ("record_id", "attempt", "stream_id", "arrived_at")


def _evaluate_first_attempt(
    messages: DataFrame, log: DataFrame, is_skewed: bool
) -> DataFrame:
    """Deduplicate records and mark those that arrive during an outage as ``sink_unavailable``."""
    retry_keys = drop_redelivered(messages.select(*_RETRY_KEY))
    unavailable = (
        with_lane_state(retry_keys, log, "arrived_at", is_skewed)
        .filter(F.col("lane_state") == LogKind.DOWN)
        .select("record_id", F.lit(Reason.SINK_UNAVAILABLE).alias("reason"))
    )
    attempts = drop_redelivered(messages).join(unavailable, "record_id", "left")
    return attempts.withColumns(
        {"n_offers": F.lit(1), "settled_at": F.col("arrived_at")}
    )


def _find_final_attempt(
    pending: DataFrame, log: DataFrame, policy: RetryPolicy, is_skewed: bool
) -> DataFrame:
    """Return each pending message's first attempt while its stream is up, or else its last attempt.

    All attempt times are known in advance, so a single lookup covers them all.
    """
    delay_ms = (F.col("n_offers") - 1) * policy.backoff_ms
    attempts = (
        pending.select(*_RETRY_KEY)
        .withColumn(
            "n_offers", F.explode(F.sequence(F.lit(1), F.lit(policy.max_attempts)))
        )
        .withColumn("settled_at", add_millis(F.col("arrived_at"), delay_ms))
    )
    is_down = F.col("lane_state").eqNullSafe(LogKind.DOWN)
    reason = F.when(is_down, Reason.RETRIES_EXHAUSTED).alias("reason")
    attempt = F.struct("n_offers", "settled_at", reason)
    final_attempts = (
        with_lane_state(attempts, log, "settled_at", is_skewed)
        .filter(~is_down | (F.col("n_offers") == policy.max_attempts))
        .groupBy("record_id")
        .agg(F.min(attempt).alias("offer"))
        .select("record_id", "offer.*")
    )
    return (
        pending.drop("route", "reason", "n_offers", "settled_at")
        .join(final_attempts, "record_id")
        .withColumn("attempt", F.col("attempt") + F.col("n_offers") - 1)
    )


def ingest_with_retries(
    messages: DataFrame,
    log: DataFrame,
    sink: Sink,
    settings: IngestSettings = DEFAULT_SETTINGS,
    policy: RetryPolicy = DEFAULT_RETRY,
    commit_id: str | None = None,
) -> None:
    """Ingest each record once, retrying those whose stream is down according to ``log``.

    A message that hits an outage is not validated, and is retried with its content and attributes
    unchanged. Every message ends up in the target or the dead-letter table, with ``n_offers`` and
    ``settled_at``.
    """
    if policy.max_attempts is None:
        raise SettingsError(
            "A lane may stay down for good, so the loop needs max_attempts"
        )
    spark = messages.sparkSession
    commit_id = commit_id or new_commit_id()
    is_skewed = has_hot_key(messages, "stream_id")
    retry_queue = FolderTable(spark, new_work_dir(spark, "retry-queue"))

    first_pass_sink = replace(sink, waiting=retry_queue)
    ingest(
        _evaluate_first_attempt(messages, log, is_skewed),
        first_pass_sink,
        settings,
        f"{commit_id}-first",
    )
    if retry_queue.exists():
        final_attempts = _find_final_attempt(retry_queue.read(), log, policy, is_skewed)
        ingest(final_attempts, sink, settings, f"{commit_id}-again")


def retry_waiting(
    sink: Sink,
    settings: IngestSettings = DEFAULT_SETTINGS,
    policy: RetryPolicy | None = DEFAULT_RETRY,
) -> PullReport | None:
    """Redeliver the messages pending a retry as a single pull, and return its report.

    Each message's attempt count is incremented unless ``policy`` is None. Messages that hit another
    transient failure stay queued, and those that exhaust their attempts are dead-lettered. If the
    target cannot be opened, nothing is sent and no attempt is counted. Messages whose write may
    have committed are handled afterwards, as in :func:`settle_writes`.
    """

    def apply_retry_policy(pending: DataFrame) -> DataFrame:
        if policy is None:
            return pending.drop("route", "reason")
        requeued, exhausted = requeue(pending, policy)
        return requeued.unionByName(exhausted, allowMissingColumns=True)

    return _redeliver_pending(sink, apply_retry_policy, settings)


def drain_waiting(
    sink: Sink,
    log: DataFrame,
    settings: IngestSettings = DEFAULT_SETTINGS,
    policy: RetryPolicy = DEFAULT_RETRY,
) -> None:
    """Retry each pending message at every backoff interval after its pull, until its stream is up.

    Messages carry ``pulled_at`` and their stream in ``pulled_by``, and ``log`` records that
    stream's outages. The first attempt made while it is up is final; if there is none, the message
    is dead-lettered. Either way it carries ``n_offers``. Messages stay pending only if this write
    fails transiently or is not acknowledged.
    """
    if policy.max_attempts is None:
        raise SettingsError(
            "A lane may stay down for good, so the loop needs max_attempts"
        )
    _redeliver_pending(
        sink, lambda pending: _with_final_attempt(pending, log, policy), settings
    )


def _with_final_attempt(
    pending: DataFrame, log: DataFrame, policy: RetryPolicy
) -> DataFrame:
    pending = pending.drop("route", "reason", "n_offers")
    remaining_attempts = policy.max_attempts - F.greatest("attempt", F.lit(1))
    attempts = pending.filter(remaining_attempts > 0).select(
        *MESSAGE_KEY,
        F.col("pulled_by").alias("stream_id"),
        "pulled_at",
        F.explode(F.sequence(F.lit(1), remaining_attempts)).alias("offer_no"),
    )
    due_at = add_millis(F.col("pulled_at"), F.col("offer_no") * policy.backoff_ms)
    is_skewed = has_hot_key(pending, "pulled_by")
    first_available = (
        with_lane_state(attempts.withColumn("due_at", due_at), log, "due_at", is_skewed)
        .filter(~F.col("lane_state").eqNullSafe(LogKind.DOWN))
        .groupBy(*MESSAGE_KEY)
        .agg(F.min("offer_no").alias("offer_no"))
    )
    outcome_columns = {
        "n_offers": F.coalesce("offer_no", F.greatest(remaining_attempts, F.lit(0))),
        "reason": F.when(F.col("offer_no").isNull(), Reason.RETRIES_EXHAUSTED),
    }
    return (
        pending.join(first_available, list(MESSAGE_KEY), "left")
        .withColumns(outcome_columns)
        .drop("offer_no")
    )


def settle_writes(sink: Sink, settings: IngestSettings = DEFAULT_SETTINGS) -> list[str]:
    """Resolve in-doubt writes, which may have committed although their messages are still pending.

    Each write is resent under its original commit id, which a table applies only once. A lost write
    therefore commits now, and a delayed one is not duplicated, whether it commits before, during or
    after this call. No attempt is counted and no message is given up on: a write that is still
    unacknowledged stays pending, and a non-retriable error is raised. Returns the resolved ids.
    """
    return (
        _resolve_in_doubt_writes(sink, _get_in_doubt_writes(sink), settings)
        if sink.waiting.exists()
        else []
    )


def _get_in_doubt_writes(sink: Sink) -> list[str]:
    """Return the ids of writes that timed out awaiting an ack or committed despite an error."""
    pending = sink.waiting.read()
    if WRITE_ID_COLUMN not in pending.columns:
        return []
    has_ack_timeout = F.max(F.col("reason") == Reason.ACK_TIMEOUT)
    writes = (
        pending.dropna(subset=WRITE_ID_COLUMN)
        .groupBy(WRITE_ID_COLUMN)
        .agg(has_ack_timeout)
        .collect()
    )
    return sorted(
        write_id
        for write_id, timed_out in writes
        if timed_out or sink.target.has_commit(write_id)
    )


def _belongs_to_writes(write_ids: list[str]) -> Column:
    return (
        F.col(WRITE_ID_COLUMN).isin(write_ids).eqNullSafe(True)
        if write_ids
        else F.lit(False)
    )


def _resolve_in_doubt_writes(
    sink: Sink, write_ids: list[str], settings: IngestSettings
) -> list[str]:
    resolved_ids = []
    for write_id in write_ids:
        messages = sink.waiting.read().filter(F.col(WRITE_ID_COLUMN) == write_id)
        try:
            to_resend = messages.drop("route", "reason", WRITE_ID_COLUMN)
            sink.deliver(
                validate(to_resend, sink.record_schema(), settings), write_id, settings
            )
            resolved_ids.append(write_id)
        except WRITE_ERRORS as error:
            if not is_retriable(error):
                raise
            logger.warning("The write %s is still in doubt: %s", write_id, error)
    if resolved_ids:
        sink.waiting.replace(
            sink.waiting.read().filter(~_belongs_to_writes(resolved_ids))
        )
    return resolved_ids


def _redeliver_pending(
    sink: Sink, prepare: Callable[[DataFrame], DataFrame], settings: IngestSettings
) -> PullReport | None:
    """Redeliver the messages due for a retry, leaving only those still pending in the queue."""
    if not sink.waiting.exists():
        return None
    try:
        sink.target.open()
    except WRITE_ERRORS as error:
        logger.warning(
            "The target cannot be opened, so messages keep waiting: %s", error
        )
        return None
    spark = sink.waiting.spark
    pending = sink.waiting.read()
    in_doubt_ids = _get_in_doubt_writes(sink)
    is_due = (F.col("route") == Route.RETRY) & ~_belongs_to_writes(in_doubt_ids)
    report = None
    if not pending.filter(is_due).isEmpty():
        with Workspace(spark):
            retry_queue = FolderTable(spark, new_work_dir(spark, "retry-queue")).create(
                pending.schema
            )
            # The commit id is stable until the queue is rewritten, so a rerun completes the write.
            to_retry = prepare(pending.filter(is_due))
            commit_id = sink.waiting.fingerprint()
            retry_sink = replace(sink, waiting=retry_queue)
            report = retry_sink.offer(
                to_retry.drop(WRITE_ID_COLUMN), commit_id, settings
            ).receipt
            still_pending = pending.filter(~is_due).unionByName(
                retry_queue.read(), allowMissingColumns=True
            )
            sink.waiting.make_room_for(still_pending).replace(still_pending)
    _resolve_in_doubt_writes(sink, in_doubt_ids, settings)
    return report
