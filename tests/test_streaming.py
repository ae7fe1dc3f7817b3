import os
import random
from dataclasses import replace
from datetime import timedelta
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from sluicegate import (
    CatalogTable,
    FolderTable,
    IngestSettings,
    NonRetriableError,
    RecoveryPolicy,
    ingest_stream,
    offer_stream,
    pending_errors,
    resume_ingest,
    retry_waiting,
    stream_messages,
    stream_table,
)
from sluicegate.schemas import DELIVERY_LOG, LOG_KEY, MESSAGES, SECURITY_EVENTS
from sluicegate.streaming import monitors
from sluicegate.streaming.drop_folder import summarize_file_outcomes, watch_drop_folder
from sluicegate.streaming.ingestion import forward_deduplicated, ingest_topics
from sluicegate.streaming.metrics import compute_run_metrics
from sluicegate.streaming.runner import run_with_recovery
from tests.support import (
    NOON,
    FlakyTable,
    assert_same_rows,
    make_event_sink,
    collect_rows,
)

NO_BACKOFF_POLICY = RecoveryPolicy(retries=2, backoff_ms=0)


class ManualStream:
    """File-backed test stream that produces one micro-batch per call to ``add``."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = folder / "feed"
        self.schema = schema
        self.folder.mkdir()
        self.stream = stream_table(spark, str(self.folder), schema, max_files=1)
        self.ids = count()

    def add(self, *rows):
        batch_df = self.spark.createDataFrame(rows, self.schema).coalesce(1)
        batch_df.write.mode("append").parquet(str(self.folder))

    def add_messages(self, *contents):
        self.add(*((next(self.ids), 1, NOON, content, None, 1) for content in contents))


@pytest.fixture(autouse=True)
def few_state_partitions(configured):
    with configured({"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def queue(spark, tmp_path):
    return ManualStream(spark, tmp_path, MESSAGES)


@pytest.fixture
def log(spark, tmp_path):
    return ManualStream(spark, tmp_path, DELIVERY_LOG)


def make_log_row(seq, kind, seconds=0, channel=1, offset=None, message=None):
    causes = message and [("IOException", message)]
    return (
        1,
        seq,
        NOON + timedelta(seconds=seconds),
        kind,
        seq,
        channel,
        offset,
        1,
        1,
        causes,
    )


def routes(sink):
    return collect_rows(
        sink.outcomes().select("record_id", "route").orderBy("record_id")
    )


def test_missing_target_fails_fast(spark, tmp_path, queue):
    sink = make_event_sink(
        spark, tmp_path, FolderTable(spark, str(tmp_path / "missing"))
    )
    with pytest.raises(NonRetriableError):
        resume_ingest(queue.stream, sink, str(tmp_path / "checkpoint"))
    assert not spark.streams.active


def test_stream_resumes_from_checkpoint_and_records_metrics(spark, tmp_path, queue):
    sink = make_event_sink(spark, tmp_path)
    metrics = FolderTable(spark, str(tmp_path / "metrics"))
    for contents in ([], [b"{}", b"no"], [b"{}"], []):
        if contents:
            queue.add_messages(*contents)
        ingest_stream(
            queue.stream, sink, str(tmp_path / "c"), metrics=metrics
        ).awaitTermination()
    assert routes(sink) == [(0, "success"), (1, "failure"), (2, "success")]
    run_metrics = compute_run_metrics(metrics.read()).first()
    assert (run_metrics.n_batches, run_metrics.n_records, run_metrics.n_delivered) == (
        2,
        3,
        2,
    )
    assert 0 < run_metrics.visible_p50_ms <= run_metrics.commit_p50_ms


def test_new_checkpoint_is_not_treated_as_replay(spark, tmp_path, queue):
    sink = make_event_sink(spark, tmp_path)
    queue.add_messages(b"{}")
    for checkpoint in ("first", "second"):
        resume_ingest(queue.stream, sink, str(tmp_path / checkpoint))
    assert sink.target.read().count() == 2


@pytest.mark.parametrize("in_catalog", [False, True], ids=["folder", "catalog"])
def test_crash_after_target_write_does_not_duplicate_rows(
    spark, tmp_path, queue, in_catalog
):
    target = None
    if in_catalog:
        target = CatalogTable(spark, "stream_test")
        target.create(
            "severity string, commit_id string", path=str(tmp_path / "events")
        )
    sink = make_event_sink(spark, tmp_path, target)
    audit_log = FlakyTable(spark, tmp_path / "flaky", OSError("lost"), schema=None)
    sink = replace(sink, audit_log=audit_log)
    queue.add_messages(b"{}", b"no")
    queue.add_messages(b"{}")

    assert (
        resume_ingest(
            queue.stream, sink, str(tmp_path / "checkpoint"), recovery=NO_BACKOFF_POLICY
        )
        == 1
    )
    assert routes(sink) == [(0, "success"), (1, "failure"), (2, "success")]
    assert sink.target.read().count() == 2


@pytest.mark.parametrize(
    ("error", "n_tries"),
    [(ConnectionError("reset"), 3), (PermissionError("denied"), 1)],
)
def test_recovery_stops_after_max_retries_or_non_retriable_error(
    spark, tmp_path, queue, error, n_tries
):
    target = FlakyTable(spark, tmp_path / "events", *[error] * 9)
    sink = make_event_sink(spark, tmp_path, target)
    queue.add_messages(b"{}")
    with pytest.raises(StreamingQueryException, match=str(error)):
        resume_ingest(
            queue.stream, sink, str(tmp_path / "c"), recovery=NO_BACKOFF_POLICY
        )
    assert 9 - len(target.errors) == n_tries


def test_offer_stream_continues_after_target_write_failures(spark, tmp_path, queue):
    target = FlakyTable(
        spark, tmp_path / "events", ConnectionError(), PermissionError()
    )
    sink = make_event_sink(spark, tmp_path, target)
    for _ in range(3):
        queue.add_messages(b"{}")
    offer_stream(queue.stream, sink, str(tmp_path / "checkpoint")).awaitTermination()
    assert routes(sink) == [(0, "retry"), (1, "failure"), (2, "success")]
    retry_waiting(sink)
    assert routes(sink) == [(0, "success"), (1, "failure"), (2, "success")]


class FakeQuery:
    """Fake streaming query that raises the given error or terminates normally."""

    def __init__(self, error=None, n_rows=0, message="Processing new data"):
        self.error, self.isActive = error, True
        self.status = {"message": message}
        self.recentProgress = (
            [SimpleNamespace(numInputRows=n_rows)] if n_rows is not None else []
        )
        self.runId = "made-up"

    def awaitTermination(self):
        if self.error:
            raise self.error

    def stop(self):
        self.isActive = False


def test_progress_resets_retry_count():
    queries = [FakeQuery(OSError(), n_rows=1) for _ in range(4)] + [FakeQuery()]
    assert run_with_recovery(iter(queries).__next__, NO_BACKOFF_POLICY) == 4


@pytest.mark.parametrize("message", ["Initializing sources", "Processing new data"])
def test_stalled_restart_is_stopped_and_counts_as_retry(spark, message):
    stalled_query = FakeQuery(n_rows=None, message=message)
    start_query = iter([FakeQuery(OSError()), stalled_query]).__next__
    with pytest.raises(TimeoutError):
        run_with_recovery(
            start_query, RecoveryPolicy(retries=1, backoff_ms=0, timeout_ms=10)
        )
    assert not stalled_query.isActive


def test_redelivered_broker_record_is_written_once_across_crash(spark, tmp_path):
    schema = (
        "value binary, topic string, partition int, offset long, timestamp timestamp"
    )
    source = ManualStream(spark, tmp_path, schema)
    sink = make_event_sink(
        spark, tmp_path, FlakyTable(spark, tmp_path / "events", OSError("lost"))
    )
    for offsets in ([1, 1], [1, 2]):
        source.add(*((b"{}", "t", 0, offset, NOON) for offset in offsets))
        run_with_recovery(
            lambda: ingest_topics(source.stream, sink, str(tmp_path / "c")),
            NO_BACKOFF_POLICY,
        )
    assert routes(sink) == [("t/0/1", "success"), ("t/0/2", "success")]


@pytest.mark.parametrize("within", [None, "1 hour"])
def test_forwarding_drops_duplicates_but_keeps_late_messages(
    spark, tmp_path, queue, within
):
    output = FolderTable(spark, str(tmp_path / "output"))
    for arrivals in ([(1, 0)], [(1, 0), (2, 48)], [(3, 0)]):
        queue.add(
            *(
                (n, 1, NOON + timedelta(hours=hours), b"x", None, 1)
                for n, hours in arrivals
            )
        )
        forward_deduplicated(
            queue.stream, output, str(tmp_path / "c"), within=within
        ).awaitTermination()
    assert sorted(row.record_id for row in output.read().collect()) == [1, 2, 3]


def test_hot_key_duplicates_are_dropped_before_shuffle(spark, tmp_path, queue):
    output = FolderTable(spark, str(tmp_path / "output"))
    messages = [(n, 1, NOON, bytes([255, n]), {"producer": None}, 1) for n in range(3)]
    queue.add(*messages, *[messages[1]] * 5000)
    query = forward_deduplicated(queue.stream, output, str(tmp_path / "c"))
    query.awaitTermination()
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        == 0
    )
    assert_same_rows(
        collect_rows(output.read()),
        collect_rows(spark.createDataFrame(messages, MESSAGES)),
    )


def test_trigger_bytes_limits_micro_batch_size(spark, tmp_path, queue):
    for _ in range(3):
        queue.add_messages(b"{}")
    stream_df = stream_table(spark, str(queue.folder), MESSAGES, trigger_bytes=100)
    query = ingest_stream(
        stream_df, make_event_sink(spark, tmp_path), str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]


@pytest.mark.parametrize(
    ("unit", "whole_file_bytes", "n_messages"),
    [("file", 99, 2), ("line", 99, 3), ("line", 2, 3)],
)
def test_stream_messages_emits_one_message_per_file_or_line(
    spark, tmp_path, unit, whole_file_bytes, n_messages
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one").write_bytes(b"{}")
    (tmp_path / "in" / "two").write_bytes(b"{}\n\n{}\n")
    sink = make_event_sink(spark, tmp_path)
    messages_df = stream_messages(
        spark, str(tmp_path / "in"), 1, unit, whole_file_bytes=whole_file_bytes
    )
    query = ingest_stream(messages_df, sink, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert len(query.recentProgress) == 2
    assert sink.outcomes().count() == n_messages
    assert unit == "file" or sink.target.read().count() == n_messages


def test_drop_folder_ingests_each_file_once_regardless_of_age_or_size(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    sink = make_event_sink(spark, tmp_path)
    file_registry = FolderTable(spark, str(tmp_path / "files"))
    file_batches = [
        {
            "a.json": b"{}",
            "blank.jsonl": b"\n",
            "b.tmp": b"{}",
            "0.json": b"",
            "0.jsonl": b"",
        },
        {"large.jsonl": b"{}\nno\n" * 5, "large.json": b"{" + b" " * 20 + b"}"},
    ]
    file_batches[0]["_hidden.json"], file_batches[1][".hidden.jsonl"] = (
        b"{}",
        b"{}\r\n" * 4,
    )
    limits = {
        "max_files": 2,
        "settings": IngestSettings(max_bytes=10),
        "whole_file_bytes": 10,
    }
    for age_days, files in zip((0, 400), file_batches):
        for name, content in files.items():
            (folder / name).write_bytes(content)
            os.utime(folder / name, ((NOON - timedelta(age_days)).timestamp(),) * 2)
        watch_drop_folder(
            spark,
            str(folder),
            sink,
            file_registry,
            str(tmp_path / "checkpoint"),
            **limits,
        ).awaitTermination()
    name = "substring_index(path, '/', -1)"
    summary_df = summarize_file_outcomes(sink, file_registry).selectExpr(
        name, "n_success", "n_failure"
    )
    assert_same_rows(
        collect_rows(summary_df),
        [
            *[
                ("a.json", 1, 0),
                ("blank.jsonl", 0, 0),
                ("large.jsonl", 5, 5),
                ("large.json", 0, 1),
            ],
            *[
                ("0.json", 0, 1),
                ("0.jsonl", 0, 0),
                ("_hidden.json", 1, 0),
                (".hidden.jsonl", 4, 0),
            ],
        ],
    )


def run_monitor_batch(monitor, source, *rows):
    """Add one micro-batch, run the monitor to completion and return its sorted output rows."""
    source.add(*rows)
    monitor.start(source.stream).awaitTermination()
    return sorted(collect_rows(monitor.read()))


def test_ack_timeouts_are_updated_as_responses_arrive(spark, tmp_path, log):
    monitor = monitors.AckTimeouts(spark, str(tmp_path))
    deadline = NOON + timedelta(seconds=30)
    late_ack_at = NOON + timedelta(seconds=31)
    sends = [make_log_row(n, "send", offset=n) for n in (1, 2, 3)]

    result = run_monitor_batch(
        monitor, log, *sends[:2], make_log_row(9, "error", 5, offset=3)
    )
    assert [row[1] for row in result] == [1, 2]
    acks = [make_log_row(4, "ack", 30, offset=1), make_log_row(5, "ack", 31, offset=2)]
    result = run_monitor_batch(monitor, log, *sends, *acks)
    assert result == [(1, 2, 1, 2, 2, 1, deadline, late_ack_at)]


@pytest.mark.parametrize(
    ("kind", "n_changed"), [(monitors.AckTimeouts, 2), (monitors.LaneStatus, 1)]
)
def test_monitor_updates_state_incrementally_and_uses_rocksdb(
    spark, tmp_path, log, monkeypatch, kind, n_changed
):
    monitor = kind(spark, str(tmp_path))
    for n in range(6):
        log.add(
            make_log_row(2 * n, "send", offset=n),
            make_log_row(2 * n + 1, "ack", offset=n - 1),
        )
    with monkeypatch.context() as patch:
        patch.setattr(FolderTable, "read", lambda _: pytest.fail("The table was read"))
        query = monitor.start(log.stream)
        query.awaitTermination()
    state_metrics = [progress.stateOperators[0] for progress in query.recentProgress]
    assert [metrics.numRowsUpdated for metrics in state_metrics] == [n_changed] * 6
    assert any(name.startswith("rocksdb") for name in state_metrics[0].customMetrics)
    monitor.compact()
    assert monitor.read().count() == 1


def test_pending_errors_state_updates_per_batch_stay_constant(
    spark, tmp_path, log, monkeypatch
):
    monitor = monitors.PendingErrors(spark, str(tmp_path))
    step = monitor.segment_length
    kinds = ["trigger", "async_error", "trigger", "async_error"]
    rows = [
        make_log_row(n * step + i, kind)
        for n in range(30)
        for i, kind in enumerate(kinds)
    ]
    writer = spark.createDataFrame(rows, DELIVERY_LOG).coalesce(1).write.mode("append")
    writer.option("maxRecordsPerFile", len(kinds)).parquet(str(log.folder))
    with monkeypatch.context() as patch:
        patch.setattr(FolderTable, "read", lambda _: pytest.fail("The table was read"))
        query = monitor.start(log.stream)
        query.awaitTermination()
    # Each batch updates three state rows: its segment, the next segment's view of it, and the lane bounds.
    assert [p.stateOperators[0].numRowsUpdated for p in query.recentProgress] == [
        3
    ] * 30
    reported_seqs = sorted(row.seq for row in monitor.table.read().collect())
    assert reported_seqs == [n * step + i for n in range(30) for i in (0, 2)][1:]


def test_late_row_can_clear_or_move_reported_error(spark, tmp_path, log):
    monitor = monitors.PendingErrors(spark, str(tmp_path))
    errors = [
        make_log_row(10, "async_error", offset=4, message="a"),
        make_log_row(9000, "async_error"),
    ]

    result = run_monitor_batch(
        monitor,
        log,
        *errors,
        make_log_row(5000, "trigger"),
        make_log_row(9002, "trigger"),
    )
    assert result == [
        (1, 5000, NOON, "offset=4: a"),
        (1, 9002, NOON, "offset=null: null"),
    ]
    monitor.compact()
    result = run_monitor_batch(
        monitor,
        log,
        make_log_row(3000, "trigger"),
        make_log_row(9001, "ack"),
        errors[0],
    )
    assert result == [(1, 3000, NOON, "offset=4: a")]


def test_pending_error_persists_across_segment_boundary_and_restart(
    spark, tmp_path, log
):
    boundary = monitors.PendingErrors.segment_length

    def run_and_get_errors(*rows):
        monitor = monitors.PendingErrors(spark, str(tmp_path))
        run_monitor_batch(monitor, log, *rows)
        return [
            (seq, error)
            for _, seq, _, error in sorted(collect_rows(monitor.table.read()))
        ]

    assert (
        run_and_get_errors(
            make_log_row(boundary - 2, "async_error", offset=1, message="a")
        )
        == []
    )
    assert run_and_get_errors(make_log_row(boundary, "trigger")) == [
        (boundary, "offset=1: a")
    ]
    later_error = make_log_row(boundary - 1, "async_error", offset=2, message="b")
    assert run_and_get_errors(later_error) == [(boundary, "offset=2: b")]


def test_pending_errors_on_out_of_order_stream_match_batch_result(spark, tmp_path, log):
    rng = random.Random(0)
    kinds = ["trigger", "async_error", "async_error", "ack", "send"]
    rows = [
        (lane, *make_log_row(seq, rng.choice(kinds), offset=seq, message="m")[1:])
        for lane in (None, 2**60, 2**60 + 1)
        for seq in rng.sample(range(-150, 150), 120)
    ]
    shuffled_rows = rng.sample(rows + rows[:50], len(rows) + 50)
    for n in range(5):
        log.add(*shuffled_rows[n::5])
    monitor = monitors.PendingErrors(spark, str(tmp_path))
    monitor.segment_length = 4
    monitor.start(log.stream).awaitTermination()
    columns = ("stream_id", "seq", "surfaced_error")
    expected_df = pending_errors(spark.createDataFrame(rows, DELIVERY_LOG)).dropna(
        subset=columns[-1]
    )
    assert expected_df.count() > 20
    assert_same_rows(
        collect_rows(monitor.table.read().select(*columns)),
        collect_rows(expected_df.select(*columns)),
    )


def test_pending_errors_shuffles_one_row_of_two_strings_per_state_key(
    spark, tmp_path, log
):
    log.add(
        *(
            make_log_row(seq, "trigger" if seq % 2 else "async_error")
            for seq in range(200)
        )
    )
    monitor = monitors.PendingErrors(spark, str(tmp_path))
    query = monitor.start(log.stream)
    query.awaitTermination()
    plan_node = query._jsq.streamingQuery().lastExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert plan_node.schema().simpleString() == "struct<address:string,marks:string>"
    assert plan_node.metrics().apply("shuffleRecordsWritten").value() == 1
    assert monitor.read().count() == 100


def test_error_messages_are_preserved_with_null_lanes_duplicates_and_idle_batches(
    spark, tmp_path, log
):
    # Synthetic error messages containing characters that require JSON escaping.
    error_messages = ['"a",\\[1]', "\x00\n\t\u2028", "é\U0001f30a", None]
    errors = [
        make_log_row(2000 * n, "async_error", message=text)
        for n, text in enumerate(error_messages)
    ]
    triggers = [
        make_log_row(2000 * n + 1, "trigger") for n in range(len(error_messages))
    ]
    lanes = (None, -(2**63))
    for rows in (
        errors * 2,
        [make_log_row(5, "send"), make_log_row(6, None)],
        triggers + errors + triggers,
    ):
        log.add(*((lane, *row[1:]) for lane in lanes for row in rows))
    monitor = monitors.PendingErrors(spark, str(tmp_path))
    monitor.start(log.stream).awaitTermination()
    expected = [
        (lane, 2000 * n + 1, NOON, f"offset=null: {text or 'null'}")
        for lane in lanes
        for n, text in enumerate(error_messages)
    ]
    assert_same_rows(collect_rows(monitor.read()), expected)


def test_batches_leaving_no_pending_error_update_few_state_rows(spark, tmp_path, log):
    monitor = monitors.PendingErrors(spark, str(tmp_path))
    for start in (0, 5 * monitor.segment_length):
        log.add(
            make_log_row(start + 1, "async_error"), make_log_row(start + 2, "trigger")
        )
    query = monitor.start(log.stream)
    query.awaitTermination()
    assert [p.stateOperators[0].numRowsUpdated for p in query.recentProgress] == [1, 2]
    assert monitor.read().count() == 2


def test_cleared_error_stays_cleared_after_compaction(spark, tmp_path, log):
    monitor = monitors.PendingErrors(spark, str(tmp_path))
    log.add(make_log_row(1, "async_error"))
    assert run_monitor_batch(monitor, log, make_log_row(3, "ack")) == []
    monitor.compact()
    assert (
        run_monitor_batch(monitor, log, make_log_row(monitor.segment_length, "trigger"))
        == []
    )
    assert run_monitor_batch(monitor, log, make_log_row(2, "trigger")) == [
        (1, 2, NOON, "offset=null: null")
    ]


def test_pending_errors_on_sparse_lanes_match_batch_result_after_each_micro_batch(
    spark, tmp_path, log
):
    rng = random.Random(1)
    kinds = ["trigger", "async_error", "async_error", "ack", "open"]
    rows = [
        (lane, *make_log_row(seq, rng.choice(kinds), offset=seq)[1:])
        for lane in (None, *range(400))
        for seq in rng.sample(range(-16, 20), rng.randint(1, 10))
    ]
    shuffled_rows = rng.sample(rows + rows[::5], len(rows + rows[::5]))
    processed_rows = []
    monitor = monitors.PendingErrors(spark, str(tmp_path))
    columns = [*LOG_KEY, "surfaced_error"]
    monitor.segment_length = 4
    for n in range(3):
        processed_rows += shuffled_rows[n::3]
        run_monitor_batch(monitor, log, *shuffled_rows[n::3])
        expected = pending_errors(spark.createDataFrame(processed_rows, DELIVERY_LOG))
        expected = collect_rows(
            expected.dropna(subset="surfaced_error").select(columns)
        )
        assert len(expected) > 20
        assert_same_rows(collect_rows(monitor.table.read().select(columns)), expected)


def test_older_row_does_not_overwrite_lane_status(spark, tmp_path, log):
    monitor = monitors.LaneStatus(spark, str(tmp_path))
    seen_at = NOON + timedelta(seconds=9)

    result = run_monitor_batch(
        monitor, log, make_log_row(9, "send", 9, channel=2, offset=7)
    )
    assert result == [(1, 9, seen_at, None, None, -1, -1, 0)]
    older_rows = [
        make_log_row(1, "open"),
        make_log_row(2, "down", channel=None),
        make_log_row(3, "open", channel=2),
    ]
    result = run_monitor_batch(monitor, log, *older_rows)
    assert result == [(1, 9, seen_at, "open", 2, 7, -1, 8)]


def test_late_rejects_trigger_alert_for_their_window(spark, tmp_path, queue):
    monitor = monitors.RejectAlerts(spark, str(tmp_path), SECURITY_EVENTS)
    invalid_row = (1, 1, NOON + timedelta(minutes=4), b"no", None, 1)
    next_year_row = (2, 1, NOON + timedelta(365), b"{}", None, 1)

    assert run_monitor_batch(monitor, queue, *[invalid_row] * 4, next_year_row)[0] == (
        1,
        NOON,
        4,
        4,
        False,
    )
    assert run_monitor_batch(monitor, queue, invalid_row)[0] == (1, NOON, 5, 5, True)
