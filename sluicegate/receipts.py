"""The outcome of a single pull: the target's response, timestamps and per-route metrics."""

import json
import time
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cache, lru_cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicegate.failures import get_cause_chain
from sluicegate.functions.sizes import estimate_row_size
from sluicegate.outcomes import LogKind, Reason, Route

ROUTES = (Route.SUCCESS, Route.FAILURE, Route.RETRY, Route.HELD)
# Reasons why a valid message can fail after being sent.
SEND_FAILURE_REASONS = (Reason.NON_RETRIABLE, Reason.ACK_TIMEOUT, Reason.TRANSIENT)
WAS_SENT_PREDICATE = f"route = '{Route.SUCCESS}' or reason in {SEND_FAILURE_REASONS}"

# Spark reports observed metrics through an event queue, which drops events when it overflows.
_OBSERVATION_TIMEOUT_SECONDS = 5
_POLL_INTERVAL_SECONDS = 0.002

utc_now = partial(datetime.now, UTC)


class Volume(NamedTuple):
    n_records: int
    n_bytes: int


@dataclass(frozen=True)
class PullMetrics:
    """Record and byte counts for a pull.

    Attributes:
        routes: The volume of each route that received at least one message.
        sent: The volume of valid messages sent, regardless of the target's response.
        n_without_content: The number of unsuccessful messages with null content.
        dead_letters: The volume of failures as full rows, including attributes and other columns.
    """

    routes: dict[str, Volume]
    sent: Volume
    n_without_content: int
    dead_letters: Volume


@cache
def _measures() -> list[Column]:
    predicates = {route: f"route = '{route}'" for route in ROUTES} | {
        "sent": WAS_SENT_PREDICATE
    }
    sql_exprs = [
        f"count_if(route != '{Route.SUCCESS}' and content is null) as n_without_content"
    ]
    for name, predicate in predicates.items():
        sql_exprs.append(f"count_if({predicate}) as {name}_records")
        sql_exprs.append(
            f"coalesce(sum(if({predicate}, size_bytes, 0)), 0) as {name}_bytes"
        )
    return [F.expr(sql_expr) for sql_expr in sql_exprs]


@lru_cache(maxsize=64)
def _dead_letter_bytes(schema_json: str) -> Column:
    schema = StructType.fromJson(json.loads(schema_json))
    row_size = estimate_row_size(
        StructType([column for column in schema if column.name != "row"])
    )
    total_bytes = F.sum(F.when(F.col("route") == Route.FAILURE, row_size))
    return F.coalesce(total_bytes, F.lit(0)).alias("dead_letter_bytes")


class RouteCounter:
    """Counts routed messages during a write of some or all of them, avoiding an extra Spark job."""

    def __init__(self, routed_df: DataFrame):
        self._routed = routed_df
        self._observation = Observation()
        self._measures = [*_measures(), _dead_letter_bytes(routed_df.schema.json())]

    def rows(self) -> DataFrame:
        """Return the messages with the observation attached. Use the result for one write only."""
        return self._routed.observe(self._observation, *self._measures)

    def tally(self, was_written: bool) -> PullMetrics:
        """Return the metrics, running a job only if no write ran or the observation was lost."""
        metrics = was_written and self._observed()
        metrics = metrics or self._routed.agg(*self._measures).first().asDict()

        def get_volume(name: str) -> Volume:
            return Volume(metrics[f"{name}_records"], metrics[f"{name}_bytes"])

        routes = {
            route: get_volume(route) for route in ROUTES if get_volume(route).n_records
        }
        dead_letters = Volume(
            get_volume(Route.FAILURE).n_records, metrics["dead_letter_bytes"]
        )
        return PullMetrics(
            routes, get_volume("sent"), metrics["n_without_content"], dead_letters
        )

    def _observed(self) -> dict | None:
        jvm_observation = self._observation._jo
        deadline = time.monotonic() + _OBSERVATION_TIMEOUT_SECONDS
        future = jvm_observation.future()
        while not future.isCompleted():
            if time.monotonic() > deadline:
                return None
            time.sleep(_POLL_INTERVAL_SECONDS)
        # The row is empty if the optimizer determined, without a scan, that nothing is written.
        return self._observation.get if jvm_observation.getRow().length() else None


@dataclass
class PullReport:
    """The timestamps and outcome of a single pull, updated as it progresses.

    Attributes:
        sent_at: When the send finished. The ack timeout is measured from this time.
        answered_at: When the target acknowledged or failed, or the sink stopped waiting.
        reason: Why the valid messages failed; None if they succeeded.
        tally: The pull's metrics; None if the send was aborted and the messages were not stored
            elsewhere.
    """

    commit_id: str
    pulled_at: datetime = field(default_factory=utc_now)
    sent_at: datetime = field(default_factory=utc_now)
    answered_at: datetime = field(default_factory=utc_now)
    reason: str | None = None
    error: Exception | None = None
    tally: PullMetrics | None = None

    @property
    def answer(self) -> str:
        """The ``LogKind`` that records this outcome in the delivery log."""
        if self.reason == Reason.SINK_UNAVAILABLE:
            return LogKind.DOWN
        return LogKind.ERROR if self.reason else LogKind.ACK

    @property
    def causes(self) -> list[dict[str, str]] | None:
        return self.error and get_cause_chain(self.error)
