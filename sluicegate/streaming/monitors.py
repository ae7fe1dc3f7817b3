"""Streaming monitors that incrementally maintain a table from messages or log rows.

Rows may be duplicated or arrive hours late, so monitors never drop rows or rely on arrival order.
Each one keeps small, order-independent aggregates in the state store and upserts only what changed
in a micro-batch, without reading its table. All of a monitor's data is stored under one ``folder``.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sluicegate.functions import times
from sluicegate.operators.acks import OFFSET_KEY
from sluicegate.operators.backlog import CHANNEL_KEY, offset_if_kind
from sluicegate.operators.validation import validate
from sluicegate.outcomes import LogKind
from sluicegate.schemas import LOG_KEY
from sluicegate.settings import DEFAULT_SETTINGS, IngestSettings
from sluicegate.sinks.upserts import (
    TOMBSTONE_COLUMN,
    HighWaterMarkTable,
    ReportedErrorTable,
    UpsertTable,
)
from sluicegate.streaming.pending_errors import SEGMENT_LENGTH, reported_error_changes
from sluicegate.streaming.runner import start_foreach_batch


class Monitor(ABC):
    """Base class for a stateful operator whose updated groups are upserted into a table."""

    keys: tuple[str, ...]
    columns: str
    table_type: type[UpsertTable] = UpsertTable

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = self.table_type(spark, f"{folder}/table", self.keys).create(
            self.columns
        )

    @abstractmethod
    def summarize(self, stream_df: DataFrame) -> DataFrame:
        """Apply the stateful operator that maintains the monitor's state and emits changes."""

    @abstractmethod
    def update(self, changes_df: DataFrame, commit_id: str) -> None:
        """Upsert the groups that changed in a micro-batch into the table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the monitor, resuming from its checkpoint if there is one."""
        checkpoint = f"{self.folder}/checkpoint"
        return start_foreach_batch(
            self.summarize(stream_df), self.update, checkpoint, interval, "update"
        )

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.table.read()

    def compact(self) -> str:
        """Drop superseded rows and return the previous folder. The monitor must be stopped."""
        return self.table.compact()


class RejectAlerts(Monitor):
    """Counts messages and rejects per lane and arrival-time window, and alerts on reject spikes."""

    keys = ("stream_id", "window_start")
    columns = (
        "stream_id bigint, window_start timestamp, n_messages bigint, n_failed bigint, "
        "alert boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        settings: IngestSettings = DEFAULT_SETTINGS,
        *,
        window_minutes: int = 5,
        min_failed: int = 5,
        min_percent: int = 10,
    ):
        super().__init__(spark, folder)
        self.schema = schema
        self.settings = settings
        self.window_micros = window_minutes * times.MICROS_PER_MINUTE
        self.is_burst = (
            f"n_failed >= {min_failed} and n_failed * 100 >= n_messages * {min_percent}"
        )

    def summarize(self, stream_df: DataFrame) -> DataFrame:
        window_start = times.floor_time(F.col("arrived_at"), self.window_micros)
        return (
            validate(stream_df, self.schema, self.settings)
            .groupBy("stream_id", window_start.alias("window_start"))
            .agg(F.count("*").alias("n_messages"), F.count("reason").alias("n_failed"))
            .withColumn("alert", F.expr(self.is_burst))
        )

    def update(self, changes_df: DataFrame, commit_id: str) -> None:
        self.table.upsert(changes_df, commit_id)


class AckTimeouts(Monitor):
    """Tracks sends that receive no response (ack or error) within the timeout.

    A send is inserted with its ``deadline`` as soon as it is read, and deleted if an on-time
    response is read. Rows past their deadline have timed out.
    """

    keys = LOG_KEY
    columns = (
        "stream_id bigint, seq bigint, channel_id bigint, offset_id bigint, batch_id bigint, "
        "n_records int, deadline timestamp, late_ack_at timestamp"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: IngestSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, folder)
        self.settings = settings

    def summarize(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the sends and the earliest response and ack times for each offset."""
        kind = F.col("kind")
        logged_at = F.col("logged_at")
        deadline = times.add_millis(logged_at, self.settings.ack_timeout_ms).alias(
            "deadline"
        )
        send = F.struct("seq", "batch_id", "n_records", deadline)
        return (
            stream_df.filter(kind.isin(LogKind.SEND, LogKind.ACK, LogKind.ERROR))
            .filter("offset_id is not null")
            .groupBy(*OFFSET_KEY)
            .agg(
                F.collect_set(F.when(kind == LogKind.SEND, send)).alias("sends"),
                F.min(F.when(kind != LogKind.SEND, logged_at)).alias("answered_at"),
                F.min(F.when(kind == LogKind.ACK, logged_at)).alias("late_ack_at"),
            )
        )

    def update(self, changes_df: DataFrame, commit_id: str) -> None:
        """Upsert or delete sends. Each group holds its full state, so the table is not read."""
        # Null keys never match, so a send with a null lane or channel has no response.
        has_full_key = F.expr(
            " and ".join(f"{name} is not null" for name in OFFSET_KEY)
        )
        response_cols = {
            name: F.when(has_full_key, F.col(name))
            for name in ("answered_at", "late_ack_at")
        }
        sends_df = changes_df.withColumns(response_cols).select(
            *OFFSET_KEY, *response_cols, F.inline("sends")
        )
        is_on_time = F.expr("answered_at <= deadline").eqNullSafe(True)
        self.table.upsert(
            sends_df.withColumn(TOMBSTONE_COLUMN, is_on_time).drop("answered_at"),
            commit_id,
        )


class PendingErrors(Monitor):
    """Tracks triggers that report an async error, with one row per trigger.

    A row is written once both the trigger and its error have been read. It is updated or deleted
    if a late row falls between them; see :mod:`sluicegate.streaming.pending_errors`.
    """

    keys = ("stream_id", "error_seq")
    columns = "stream_id bigint, error_seq bigint, seq bigint, logged_at timestamp, surfaced_error string"
    table_type = ReportedErrorTable
    segment_length = SEGMENT_LENGTH

    def summarize(self, stream_df: DataFrame) -> DataFrame:
        return reported_error_changes(stream_df, self.segment_length)

    def update(self, changes_df: DataFrame, commit_id: str) -> None:
        upserts_df = changes_df.withColumn(
            TOMBSTONE_COLUMN, ~F.col("is_reported")
        ).drop("is_reported")
        self.table.upsert(upserts_df, commit_id)


class LaneStatus(Monitor):
    """Tracks each lane's last activity, state, current channel and backlog, one row per lane.

    A channel's sends may be read before its ``open`` event, so the state keeps the highest offsets
    of every channel. All stored values increase monotonically, so updates do not read the table.
    """

    keys = ("stream_id",)
    columns = (
        "stream_id bigint, seen struct<last_seq:bigint,last_seen_at:timestamp>, "
        "open_seq bigint, down_seq bigint, "
        "channel struct<open_seq:bigint,channel_id:bigint,last_sent:bigint,last_acked:bigint>"
    )
    table_type = HighWaterMarkTable

    def summarize(self, stream_df: DataFrame) -> DataFrame:
        def max_seq_for_kind(kind: str) -> Column:
            return F.max(F.when(F.col("kind") == kind, F.col("seq")))

        return stream_df.groupBy(*CHANNEL_KEY).agg(
            F.max("seq").alias("last_seq"),
            F.max_by("logged_at", "seq").alias("last_seen_at"),
            max_seq_for_kind(LogKind.OPEN).alias("open_seq"),
            max_seq_for_kind(LogKind.DOWN).alias("down_seq"),
            F.max(offset_if_kind(LogKind.SEND)).alias("last_sent"),
            F.max(offset_if_kind(LogKind.ACK)).alias("last_acked"),
        )

    def update(self, changes_df: DataFrame, commit_id: str) -> None:
        offset_cols = (
            F.when(F.col("channel_id").isNotNull(), F.col(name)).alias(name)
            for name in ("last_sent", "last_acked")
        )
        channel = F.when(
            F.col("open_seq").isNotNull(),
            F.struct("open_seq", "channel_id", *offset_cols),
        )
        lanes_df = changes_df.groupBy("stream_id").agg(
            F.max(F.struct("last_seq", "last_seen_at")).alias("seen"),
            F.max("open_seq").alias("open_seq"),
            F.max("down_seq").alias("down_seq"),
            F.max(channel).alias("channel"),
        )
        self.table.upsert(lanes_df, commit_id)

    def read(self) -> DataFrame:
        status_df = self.table.read().selectExpr(
            "stream_id",
            "seen.*",
            f"case greatest(open_seq, down_seq) when open_seq then '{LogKind.OPEN}'"
            f" when down_seq then '{LogKind.DOWN}' end as lane_state",
            "channel.channel_id",
            "coalesce(channel.last_sent, -1) as last_sent",
            "coalesce(channel.last_acked, -1) as last_acked",
        )
        return status_df.withColumn(
            "inflight", F.expr("greatest(last_sent - last_acked, 0)")
        )
