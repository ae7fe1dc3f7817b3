"""The sink's delivery log, which also persists its lane state across runs.

A pull adds too few rows to justify a Spark job, so each entry is a small, sequentially numbered
JSON file containing its rows, its per-route counts and the resulting lane state.
"""

import json
import logging
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicegate.failures import get_cause_chain
from sluicegate.filesystem import FileSystem
from sluicegate.outcomes import LogKind, Reason
from sluicegate.receipts import PullReport, utc_now
from sluicegate.schemas import DELIVERY_LOG

logger = logging.getLogger(__name__)

# The record count of a single write can overflow an int.
_LOG_ROW_DDL = DELIVERY_LOG.replace("n_records int", "n_records bigint")
_LOG_ENTRY_DDL = (
    f"commit_id string, reason string, rows array<struct<{_LOG_ROW_DDL}>>, "
    "routes array<struct<route string, n_records bigint, n_bytes bigint>>"
)


@dataclass
class LaneState:
    """A sink's current log position and channel status.

    Attributes:
        seq: Sequence number of the last log row.
        batch_id: ID of the last pull.
        channel_id: The ``seq`` of the last ``open``, or None if the target was never reached.
        offset_id: Zero-based offset of the last record sent on that channel.
        is_open: False after a failed write or reopen, until the target is reached again.
        pending_error: An error raised after its write timed out, to be reported by the next pull.
    """

    seq: int = 0
    batch_id: int = -1
    channel_id: int | None = None
    offset_id: int = -1
    is_open: bool = False
    pending_error: str | None = None


class SinkLog:
    """Records a sink's writes and their results as lane ``stream_id`` of the log at ``path``.

    A sink that reuses the folder resumes from the state left by the previous one.
    """

    def __init__(self, spark: SparkSession, path: str, stream_id: int = 0):
        self.spark = spark
        self.path = path.rstrip("/")
        self.stream_id = stream_id
        self._files = FileSystem(spark, self.path)
        self._lock = threading.RLock()
        self._n_entries, self._state = 0, LaneState()

    def state(self) -> LaneState:
        """Return the latest lane state, using exponential search to avoid listing the folder."""

        def is_missing(index: int) -> bool:
            return not self._files.exists(self._entry(index))

        with self._lock:
            n_known, step = self._n_entries, 1
            while not is_missing(n_known + step - 1):
                step *= 2
            self._n_entries += bisect_left(
                range(n_known, n_known + step - 1), True, key=is_missing
            )
            if self._n_entries > n_known:
                last_entry = json.loads(
                    self._files.read_text(self._entry(self._n_entries - 1))
                )
                self._state = LaneState(**last_entry["state"])
            return replace(self._state)

    def record(self, receipt: PullReport) -> LaneState:
        """Log a pull and return the resulting state. An empty pull logs no ``trigger`` row."""
        volumes = receipt.tally.routes if receipt.tally else {}
        routes = [
            {"route": route} | volume._asdict() for route, volume in volumes.items()
        ]
        build_rows = partial(_iter_pull_log_rows, receipt)
        return self._add(
            build_rows,
            commit_id=receipt.commit_id,
            reason=receipt.reason,
            routes=routes,
        )

    def record_late_answer(
        self, commit_id: str, sent_state: LaneState, error: BaseException | None
    ) -> None:
        """Log the result of a timed-out write. ``sent_state`` is the lane state at the timeout."""

        def build_rows(lane: LaneState) -> list[dict]:
            causes = error and get_cause_chain(error)
            lane.pending_error = (
                causes and f"offset={sent_state.offset_id}: {causes[0]['message']}"
            )
            kind = LogKind.ASYNC_ERROR if error else LogKind.ACK
            return [
                _make_log_row(
                    kind, utc_now(), causes=causes, **_position_fields(sent_state)
                )
            ]

        self._add(build_rows, commit_id=commit_id)

    def read(self) -> DataFrame:
        """Return the log rows, with their ``commit_id``, in the schema the delivery reports use."""
        return self._entries().select(F.inline("rows"), "commit_id")

    def route_counts(self) -> DataFrame:
        """Return ``n_records`` and ``n_bytes`` per ``commit_id``, ``write_reason`` and ``route``.

        ``write_reason`` is the reason a write failed. Pulls repeated with the same result, such as
        a micro-batch replayed after a crash, are deduplicated.
        """
        pull_columns = ("commit_id", F.col("reason").alias("write_reason"))
        return self._entries().select(*pull_columns, F.inline("routes")).distinct()

    def _entry(self, index: int) -> str:
        return f"{self.path}/{index:012d}.json"

    def _entries(self) -> DataFrame:
        self._files.make_folder(self.path)
        return self.spark.read.schema(_LOG_ENTRY_DDL).json(self.path, mode="FAILFAST")

    def _add(
        self, build_rows: Callable[[LaneState], Iterable[dict]], **metadata: object
    ) -> LaneState:
        with self._lock:
            while True:
                lane, rows = self.state(), []
                for row in build_rows(lane):
                    lane.seq += 1
                    rows.append({"stream_id": self.stream_id, "seq": lane.seq} | row)
                if not rows or self._write(
                    metadata | {"rows": rows, "state": asdict(lane)}
                ):
                    self._state = lane
                    return replace(lane)

    def _write(self, entry: dict) -> bool:
        """Append ``entry`` to the log. Return False if a concurrent sink claimed its index first."""
        temp_path = f"{self.path}/_{uuid.uuid4().hex}"
        self._files.write_text(temp_path, json.dumps(entry))
        try:
            self._files.rename(temp_path, self._entry(self._n_entries))
        except FileExistsError:
            self._files.delete(temp_path)
            return False
        self._n_entries += 1
        return True


def _make_log_row(kind: str, logged_at: datetime, **fields: object) -> dict:
    return {"kind": kind, "logged_at": logged_at.isoformat()} | fields


def _position_fields(lane: LaneState) -> dict:
    return {
        "batch_id": lane.batch_id,
        "channel_id": lane.channel_id,
        "offset_id": lane.offset_id,
    }


def _iter_pull_log_rows(receipt: PullReport, lane: LaneState) -> Iterator[dict]:
    """Yield the log rows for a pull, updating ``lane`` in place to the resulting state."""
    metrics = receipt.tally
    is_down = receipt.answer == LogKind.DOWN
    if not (lane.is_open or is_down):
        lane.is_open, lane.channel_id, lane.offset_id = True, lane.seq + 1, -1
        yield _make_log_row(LogKind.OPEN, receipt.pulled_at, channel_id=lane.channel_id)
    if metrics and not metrics.routes:
        return

    if lane.pending_error:
        logger.warning(
            "An earlier write failed after its deadline: %s", lane.pending_error
        )
    lane.batch_id, lane.pending_error = lane.batch_id + 1, None
    n_pulled = metrics and sum(volume.n_records for volume in metrics.routes.values())
    position = {
        "batch_id": lane.batch_id,
        "channel_id": None if is_down else lane.channel_id,
    }
    yield _make_log_row(
        LogKind.TRIGGER, receipt.pulled_at, n_records=n_pulled, **position
    )
    if metrics and not is_down:
        if not metrics.sent.n_records:
            return
        lane.offset_id += metrics.sent.n_records
        position = _position_fields(lane)
        yield _make_log_row(
            LogKind.SEND, receipt.sent_at, **metrics.sent._asdict(), **position
        )
    # A timeout leaves the channel open, since the write may still be acknowledged.
    lane.is_open = receipt.reason in (None, Reason.ACK_TIMEOUT)
    yield _make_log_row(
        receipt.answer, receipt.answered_at, causes=receipt.causes, **position
    )
