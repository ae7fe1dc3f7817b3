"""Test the delivery reports on a synthetic log against hand-computed expected rows."""

from datetime import timedelta

import pytest

from sluicegate import (
    IngestSettings,
    batch_offsets,
    classify_errors,
    delivery_stats,
    inflight_backlog,
    pending_errors,
    reconcile_acks,
    requeue,
    route_outages,
)
from sluicegate.operators.pulls import get_pending_retries, route_pulls
from sluicegate.schemas import CHANNELS, DELIVERY_LOG, MESSAGES, PULLS
from tests.support import NOON, assert_same_rows, collect_rows

NON_RETRIABLE_CAUSES = [
    ("CompletionException", None),
    ("NonRetriableException", "no such column"),
]


def timestamp_at(seconds, micros=0):
    return NOON + timedelta(seconds=seconds, microseconds=micros)


def row(seq, timestamp, kind, batch_id=None, channel=1, offset=None, causes=None):
    return (1, seq, timestamp, kind, batch_id, channel, offset, 1, 1, causes)


def send(batch_id, **overrides):
    return row(
        10 * batch_id,
        timestamp_at(0),
        "send",
        batch_id,
        **({"offset": batch_id} | overrides),
    )


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        row(0, timestamp_at(-9), "open"),
        *[send(1), row(11, timestamp_at(30), "ack", offset=1)],
        *[send(2), row(21, timestamp_at(30, 1), "ack", offset=2)],
        *[
            send(3),
            row(31, timestamp_at(5), "error", offset=3),
            row(32, timestamp_at(5), "ack", offset=3),
        ],
        *[
            send(4),
            row(41, timestamp_at(5), "ack", offset=4),
            row(42, timestamp_at(5), "error", offset=4),
        ],
        *[
            send(5, channel=None),
            row(51, timestamp_at(1), "ack", channel=None, offset=5),
        ],
        send(6, offset=None),
        *[
            send(7),
            row(71, timestamp_at(1), "error", offset=7, causes=NON_RETRIABLE_CAUSES),
        ],
        row(80, timestamp_at(60), "down"),
        row(81, timestamp_at(70), "open"),
    ]
    return spark.createDataFrame(rows + rows[:3], DELIVERY_LOG)


def make_pulls_df(spark, *pulls):
    return spark.createDataFrame(
        [(n, a, batch_id, 1, pulled_at) for n, a, batch_id, pulled_at in pulls], PULLS
    )


def test_first_response_within_ack_timeout_determines_route(log):
    assert_same_rows(
        collect_rows(reconcile_acks(log).select("batch_id", "route", "reason")),
        [
            (1, "success", None),
            (2, "retry", "ack_timeout"),
            (3, "retry", "transient"),
            (4, "success", None),
            (5, "retry", "ack_timeout"),
            (6, "success", None),
            (7, "failure", "non_retriable"),
        ],
    )


def test_outage_interval_includes_start_and_excludes_end(spark, log):
    timestamps = [
        timestamp_at(60, -1),
        timestamp_at(60),
        timestamp_at(70, -1),
        timestamp_at(70),
    ]
    pulls_df = make_pulls_df(
        spark, *((n, 1, 1, timestamp) for n, timestamp in enumerate(timestamps))
    )
    routed_df = route_outages(pulls_df, log).select("record_id", "route")
    assert_same_rows(
        collect_rows(routed_df), [(0, None), (1, "retry"), (2, "retry"), (3, None)]
    )


def test_routing_precedence_is_outage_then_validation_then_response(spark, log):
    payloads = {1: b"{}", 2: b"no", 3: b"no", 4: b"{}", 5: b"{}"}
    messages_df = spark.createDataFrame(
        [(n, 1, NOON, payload, None, 1) for n, payload in payloads.items()], MESSAGES
    )
    pulls_df = make_pulls_df(
        spark,
        (1, 1, 1, timestamp_at(0)),
        (2, 1, 2, timestamp_at(0)),
        (3, 1, 1, timestamp_at(60)),
        (4, 1, 99, timestamp_at(0)),
    )
    assert_same_rows(
        collect_rows(
            route_pulls(messages_df, pulls_df, log).select(
                "record_id", "route", "reason"
            )
        ),
        [
            (1, "success", None),
            (2, "failure", "not_json"),
            (3, "retry", "sink_unavailable"),
            (4, "retry", "transient"),
        ],
    )


def test_requeue_uses_latest_attempt_and_stops_after_five_attempts(spark, log):
    attempts = [(1, 4), (2, 5), (3, 1), (3, 2)]
    messages_df = spark.createDataFrame(
        [(n, 1, NOON, b"{}", None, a) for n, a in attempts], MESSAGES
    )
    pulls_df = make_pulls_df(
        spark,
        (1, 4, 2, timestamp_at(0)),
        (2, 5, 2, timestamp_at(0)),
        (3, 1, 2, timestamp_at(0)),
        (3, 2, 1, timestamp_at(0)),
    )
    requeued_df, exhausted_df = requeue(
        get_pending_retries(messages_df, pulls_df, log), tried_at="pulled_at"
    )
    assert collect_rows(requeued_df.select("record_id", "attempt", "arrived_at")) == [
        (1, 5, timestamp_at(3))
    ]
    assert collect_rows(exhausted_df.select("record_id", "attempt", "reason")) == [
        (2, 5, "retries_exhausted")
    ]


def test_rejected_records_count_toward_batch_size_but_get_no_offsets(spark):
    payloads = [b"{}", b" {x} ", b"no", b"{" + b" " * 9 + b"}", None, b"[]", b"{}"]
    rows = [
        (n, 1, timestamp_at(n), payload, None, 1) for n, payload in enumerate(payloads)
    ]
    settings = IngestSettings(batch_size=2, max_bytes=10)
    assert sorted(
        collect_rows(batch_offsets(spark.createDataFrame(rows * 2, MESSAGES), settings))
    ) == [
        (1, 0, 2, 2, 7, 1, timestamp_at(1)),
        (1, 1, 2, 0, 0, None, timestamp_at(3)),
        (1, 2, 2, 1, 2, 2, timestamp_at(5)),
        (1, 3, 1, 1, 2, 3, timestamp_at(6)),
    ]


def test_acks_are_cumulative_and_errors_do_not_reduce_backlog(spark):
    events = [
        ("send", 2),
        ("send", 5),
        ("error", 5),
        ("ack", 4),
        ("ack", 2),
        ("ack", 9),
    ]
    rows = [
        row(seq, timestamp_at(0), kind, offset=offset)
        for seq, (kind, offset) in enumerate(events)
    ]
    log = spark.createDataFrame(
        [*rows, row(6, timestamp_at(0), "send", channel=2, offset=7)], DELIVERY_LOG
    )
    backlog_df = inflight_backlog(
        log, spark.createDataFrame([(1, 1, None, NOON, 6)], CHANNELS)
    )
    assert sorted(
        collect_rows(backlog_df.select("seq", "inflight", "max_inflight", "at_limit"))
    ) == [
        *[
            (0, 3, 6, False),
            (1, 6, 6, True),
            (3, 1, 6, False),
            (4, 1, 6, False),
            (5, 0, 6, False),
        ],
        (6, 8, 10_000, False),
    ]


def test_aggregates_sends_and_ack_latency_by_outcome(log):
    assert sorted(collect_rows(delivery_stats(log))) == [
        (1, "ack_timeout", 2, 2, 2, 5, 30_000_001, 30_000_001),
        (1, "non_retriable", 1, 1, 1, 7, None, None),
        (1, "success", 3, 3, 3, None, 5_000_000, 30_000_000),
        (1, "transient", 1, 1, 1, 3, 5_000_000, 5_000_000),
    ]


def test_only_send_errors_with_non_retriable_root_cause_route_to_failure(spark):
    wrapper, non_retriable = NON_RETRIABLE_CAUSES
    cause_chains = [
        [wrapper, *NON_RETRIABLE_CAUSES],
        [("IOException", "reset"), non_retriable],
        [wrapper] * 2,
        [],
        None,
    ]
    rows = [
        row(seq, timestamp_at(0), "error", causes=causes)
        for seq, causes in enumerate(cause_chains)
    ]
    log = spark.createDataFrame(
        [*rows, row(5, timestamp_at(0), "down", causes=NON_RETRIABLE_CAUSES)] * 2,
        DELIVERY_LOG,
    )
    classified_df = classify_errors(log).select(
        "seq", "n_wrappers", "root_class", "route"
    )
    assert sorted(collect_rows(classified_df)) == [
        (0, 2, "NonRetriableException", "failure"),
        (1, 0, "IOException", "retry"),
        (2, 1, "CompletionException", "retry"),
        *[(3, 0, None, "retry"), (4, 0, None, "retry")],
        (5, 1, "NonRetriableException", "retry"),
    ]


def test_latest_async_error_is_reported_once_unless_cleared(spark):
    kinds = "async_error async_error down trigger trigger async_error ack trigger async_error open"
    rows = [
        row(seq, timestamp_at(-seq), kind, offset=seq, causes=NON_RETRIABLE_CAUSES)
        for seq, kind in enumerate([*kinds.split(), "trigger"])
    ]
    assert sorted(
        collect_rows(pending_errors(spark.createDataFrame(rows * 2, DELIVERY_LOG)))
    ) == [
        (1, 3, "offset=1: null", 1),
        *[(1, seq, None, None) for seq in (4, 7, 10)],
    ]
