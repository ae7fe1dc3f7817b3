from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from sluicegate import (
    CatalogTable,
    FolderTable,
    IngestSettings,
    NonRetriableError,
    RetryPolicy,
    drop_redelivered,
    ingest,
    ingest_whole_batches,
    merge_messages,
    read_csv_messages,
    reconcile_acks,
    replay_dead_letters,
    requeue,
    retry_waiting,
)
from sluicegate.operators import redelivery
from sluicegate.operators.gaps import send_offset_breaks
from sluicegate.plans.inputs import create_sink
from sluicegate.schemas import (
    BATCH_LEDGER,
    MESSAGES,
    RECEIPTS,
    SECURITY_EVENTS,
    STREAM_SETTINGS,
)
from sluicegate.sinks import merge
from sluicegate.sinks.ingestion import ingest_with_delivery_log
from sluicegate.sinks.maintenance import extend_ledger, remove_duplicates
from tests.support import (
    NOON,
    FlakyTable,
    assert_same_rows,
    make_event_sink,
    make_messages_df,
    collect_rows,
)

VALID_MESSAGE = b' {"severity":"low"}\n'
# The last message is deliberately corrupt: truncated, with an invalid UTF-8 byte.
MIXED_MESSAGES = [VALID_MESSAGE, b'{"region":"north"}', None, b"", b'{"payload":"\xff']


def outcomes(sink):
    return collect_rows(
        sink.outcomes().select("record_id", "route", "reason").orderBy("record_id")
    )


def test_ingest_routes_each_message_unchanged_to_exactly_one_table(spark, tmp_path):
    sink = make_event_sink(spark, tmp_path)
    routed_df = ingest(make_messages_df(spark, MIXED_MESSAGES), sink)

    assert collect_rows(sink.target.read()) == [(None, None, "low", None, None)]
    assert_same_rows(
        collect_rows(sink.dead_letters.read().select("content", "attributes")),
        [(content, [("producer", "test")]) for content in MIXED_MESSAGES[1:]],
    )
    assert "content" not in sink.audit_log.schema.names
    assert collect_rows(sink.audit_log.read().select("record_id", "size_bytes")) == [
        (0, len(VALID_MESSAGE))
    ]
    assert_same_rows(
        collect_rows(routed_df.select("record_id", "route", "reason")), outcomes(sink)
    )
    assert_same_rows(
        collect_rows(routed_df.select("content")),
        [(content,) for content in MIXED_MESSAGES],
    )
    assert {
        path.name for path in tmp_path.glob("dead_letters/commit_id=*/reason=*")
    } == {
        "reason=not_json",
        "reason=unknown_field",
    }


def test_empty_or_all_invalid_input_adds_no_target_rows(spark, tmp_path):
    sink = make_event_sink(spark, tmp_path)
    ingest(make_messages_df(spark, []), sink)
    assert outcomes(sink) == []
    ingest(make_messages_df(spark, [b"no"]), sink)
    assert outcomes(sink) == [(0, "failure", "not_json")]
    assert sink.target.read().isEmpty()


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")

    messages_df = make_messages_df(spark, [VALID_MESSAGE, b"no"] * 50)
    sink = make_event_sink(spark, tmp_path)
    ingest(messages_df.mapInArrow(fail_on_first_attempt, messages_df.schema), sink)
    assert [route for _, route, _ in outcomes(sink)] == ["success", "failure"] * 50
    assert sink.target.read().count() == 50


def test_missing_target_raises_before_any_write(spark, tmp_path):
    sink = make_event_sink(
        spark, tmp_path, FolderTable(spark, str(tmp_path / "missing"))
    )
    with pytest.raises(NonRetriableError):
        ingest(make_messages_df(spark, MIXED_MESSAGES), sink)
    assert list(tmp_path.iterdir()) == []


def test_schema_evolution_accepts_new_columns_and_rejects_type_conflicts(
    spark, tmp_path
):
    sink = make_event_sink(spark, tmp_path)
    messages_df = make_messages_df(spark, [VALID_MESSAGE, b"no"])
    ingest(messages_df, sink)
    ingest(messages_df.withColumn("line_no", F.lit(7)).drop("attributes"), sink)
    assert_same_rows(
        collect_rows(sink.outcomes().select("line_no")), [(None,), (7,)] * 2
    )

    with pytest.raises(NonRetriableError, match="record_id"):
        ingest(messages_df.withColumn("record_id", F.lit("text")), sink)
    assert sink.target.read().count() == 2


def test_ingest_uses_catalog_table_schema(spark, tmp_path):
    target = CatalogTable(spark, "spark_catalog.default.sink_test")
    sink = make_event_sink(
        spark, tmp_path, target.create("region string", path=str(tmp_path / "t"))
    )
    ingest(make_messages_df(spark, MIXED_MESSAGES), sink)
    assert collect_rows(spark.table("sink_test")) == [("north",)]


@pytest.mark.parametrize(
    ("error", "outcome"),
    [
        (ConnectionError("reset"), ("retry", "transient")),
        (PermissionError("denied"), ("failure", "non_retriable")),
    ],
)
def test_write_failure_reroutes_only_valid_messages(spark, tmp_path, error, outcome):
    sink = make_event_sink(
        spark, tmp_path, FlakyTable(spark, tmp_path / "events", error)
    )
    routed_df = ingest(make_messages_df(spark, [VALID_MESSAGE, b"no"]), sink)
    expected = [(0, *outcome), (1, "failure", "not_json")]
    assert outcomes(sink) == expected
    assert_same_rows(
        collect_rows(routed_df.select("record_id", "route", "reason")), expected
    )
    assert collect_rows(sink.outcomes().filter("record_id = 0").select("content")) == [
        (VALID_MESSAGE,)
    ]
    assert sink.target.read().isEmpty() and sink.audit_log.read().isEmpty()


def test_ingest_with_commit_id_raises_on_failure_and_retries_idempotently(
    spark, tmp_path
):
    sink = make_event_sink(
        spark, tmp_path, FlakyTable(spark, tmp_path / "events", OSError("full"))
    )
    messages_df = make_messages_df(spark, [VALID_MESSAGE, b"no"])
    with pytest.raises(OSError, match="full"):
        ingest(messages_df, sink, commit_id="monday")
    for _ in range(2):
        ingest(messages_df, sink, commit_id="monday")
    assert outcomes(sink) == [(0, "success", None), (1, "failure", "not_json")]
    assert sink.target.read().count() == 1


def test_failure_after_target_write_reports_commit_id_for_retry(spark, tmp_path):
    audit_log = FlakyTable(spark, tmp_path / "audit", OSError("full"), schema=None)
    sink = replace(make_event_sink(spark, tmp_path), audit_log=audit_log)
    messages_df = make_messages_df(spark, [VALID_MESSAGE, b"no"])
    with pytest.raises(OSError, match="full") as exc_info:
        ingest(messages_df, sink)
    ingest(messages_df, sink, commit_id=exc_info.value.__notes__[0].split()[-1])
    assert outcomes(sink) == [(0, "success", None), (1, "failure", "not_json")]
    assert sink.target.read().count() == 1


@pytest.mark.parametrize(
    ("n_failures", "expected"),
    [(2, (3, "success", None)), (3, (3, "failure", "retries_exhausted"))],
)
def test_waiting_messages_are_retried_until_success_or_max_attempts(
    spark, tmp_path, n_failures, expected
):
    errors = [ConnectionError("reset")] * n_failures
    sink = make_event_sink(
        spark, tmp_path, FlakyTable(spark, tmp_path / "events", *errors)
    )
    ingest(make_messages_df(spark, [VALID_MESSAGE]), sink)
    for _ in range(3):
        retry_waiting(sink, policy=RetryPolicy(max_attempts=3))
    assert collect_rows(sink.outcomes().select("attempt", "route", "reason")) == [
        expected
    ]
    assert sink.target.read().count() == (expected[1] == "success")


def test_requeue_increments_attempt_and_allows_unlimited_retries(spark):
    routed_df = make_messages_df(spark, [VALID_MESSAGE]).selectExpr(
        "*", "'retry' as route", "'transient' as reason"
    )
    requeued_df, exhausted_df = requeue(
        routed_df, RetryPolicy(max_attempts=None, backoff_ms=500)
    )
    due_at = NOON + timedelta(milliseconds=500)
    assert collect_rows(requeued_df) == [
        (0, 1, due_at, VALID_MESSAGE, [("producer", "test")], 2)
    ]
    assert exhausted_df.isEmpty()


def test_drop_redelivered_removes_duplicates_and_delivered_records(spark):
    attempts = [(1, b"second", 2), (1, b"first", 1), (2, b"delivered", 1)]
    rows = [
        (record_id, 1, NOON, content, None, attempt)
        for record_id, content, attempt in attempts
    ]
    delivered_df = spark.createDataFrame([(2, NOON), (2, NOON)], RECEIPTS)
    remaining_df = drop_redelivered(
        spark.createDataFrame(rows * 2, MESSAGES), delivered_df
    )
    assert collect_rows(remaining_df) == [rows[1]]


def test_rejected_batch_writes_no_target_rows(spark, tmp_path):
    sink = make_event_sink(spark, tmp_path)
    contents = [VALID_MESSAGE, b"no", VALID_MESSAGE, b"{oops}", VALID_MESSAGE]
    ingest_whole_batches(
        make_messages_df(spark, contents), sink, IngestSettings(batch_size=2)
    )
    assert [reason for *_, reason in outcomes(sink)] == [
        None,
        "not_json",
        "batch_rejected",
        "malformed_json",
        None,
    ]
    assert sink.target.read().count() == 2


def test_sink_delivery_log_passes_offset_and_ack_checks(spark, tmp_path):
    sink = make_event_sink(spark, tmp_path)
    log = FolderTable(spark, str(tmp_path / "log"))
    settings = IngestSettings(batch_size=2, ack_timeout_ms=600_000)
    for first_id in (0, 10):
        messages_df = make_messages_df(
            spark,
            [VALID_MESSAGE, VALID_MESSAGE, b"no", b"no", b"no", VALID_MESSAGE],
            first_id=first_id,
        )
        ingest_with_delivery_log(messages_df, sink, log, settings)

    events_df = log.read().orderBy("seq")
    expected_per_run = [
        ("open", None, None),
        *[("trigger", 2, None), ("send", 2, 1), ("ack", None, 1)],
        ("trigger", 2, None),
        *[("trigger", 2, None), ("send", 1, 2), ("ack", None, 2)],
    ]
    assert (
        collect_rows(events_df.select("kind", "n_records", "offset_id"))
        == expected_per_run * 2
    )
    assert send_offset_breaks(events_df).isEmpty()
    reconciled_df = reconcile_acks(events_df, settings).select("batch_id", "route")
    assert_same_rows(
        collect_rows(reconciled_df),
        [(batch_id, "success") for batch_id in (0, 2, 3, 5)],
    )


def test_merge_recovers_from_failed_receipts_write(spark, tmp_path):
    sink = create_sink(spark, str(tmp_path), keep="record_id bigint")
    receipts = FlakyTable(
        spark, tmp_path / "receipts", OSError("lost"), schema=RECEIPTS
    )
    messages_df = make_messages_df(spark, [VALID_MESSAGE, b"no"])
    with pytest.raises(OSError, match="lost"):
        merge_messages(messages_df, sink, receipts)
    for _ in range(2):
        report_df = merge_messages(messages_df.union(messages_df), sink, receipts)
    assert_same_rows(
        collect_rows(report_df), [(0, 1, 2, "already_delivered"), (1, 1, 2, "not_json")]
    )
    assert outcomes(sink) == [(0, "success", None), (1, "failure", "not_json")]
    assert collect_rows(receipts.read().select("record_id")) == [(0,)]


def merge_into_new_table(messages_df, folder):
    """Merge messages into a table under ``folder`` and return the report rows and the sink."""
    spark = messages_df.sparkSession
    sink = create_sink(spark, str(folder), keep="record_id bigint")
    receipts = FolderTable(spark, f"{folder}/receipts").create(RECEIPTS)
    return collect_rows(merge_messages(messages_df, sink, receipts)), sink


def test_merge_scans_large_input_only_twice(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(redelivery, "TASK_ROWS", 4)
    n_rows_read = spark.sparkContext.accumulator(0)
    rows = [(n, 1, NOON, VALID_MESSAGE, None, 1) for n in range(20)]
    counting_rdd = spark.sparkContext.parallelize(rows, 2).map(
        lambda row: n_rows_read.add(1) or row
    )
    report, _ = merge_into_new_table(
        spark.createDataFrame(counting_rdd, MESSAGES), tmp_path
    )
    assert_same_rows(report, [(n, 1, 1, "inserted") for n in range(20)])
    assert n_rows_read.value == 2 * len(rows)


def test_merge_handles_nulls_duplicates_and_empty_input(spark, tmp_path):
    attempts = [
        (1, VALID_MESSAGE, 2),
        (1, b"no", 1),
        (1, b"no", 1),
        (2, VALID_MESSAGE, 1),
        (2, None, None),
    ]
    attempts += [
        (3, VALID_MESSAGE, 1),
        (3, b"", 1),
        (4, VALID_MESSAGE, None),
        (None, VALID_MESSAGE, 1),
    ]
    rows = [
        (n, None, NOON, content, {"producer": None}, attempt)
        for n, content, attempt in attempts
    ]
    messages_df = spark.createDataFrame(rows, MESSAGES).coalesce(1)
    report, sink = merge_into_new_table(messages_df, tmp_path / "odd")
    expected_failures = [(1, 1, 3, "not_json"), (2, None, 2, "not_json")]
    assert_same_rows(
        report, [*expected_failures, (3, 1, 2, "inserted"), (4, None, 1, "inserted")]
    )
    assert_same_rows(collect_rows(sink.target.read().select("record_id")), [(3,), (4,)])
    expected_df = spark.createDataFrame([rows[1], rows[4]], MESSAGES)
    assert_same_rows(
        collect_rows(sink.dead_letters.read().select(expected_df.columns)),
        collect_rows(expected_df),
    )
    assert merge_into_new_table(messages_df.limit(0), tmp_path / "empty")[0] == []


def test_merge_materializes_content_only_for_new_dead_letters(
    spark, tmp_path, monkeypatch
):
    captured_contents, original_held = [], merge.held

    def spy_held(df):
        captured_contents.append(collect_rows(df.select("content").dropna()))
        return original_held(df)

    monkeypatch.setattr(merge, "held", spy_held)
    for _ in range(2):
        _, sink = merge_into_new_table(
            make_messages_df(spark, [VALID_MESSAGE, b"no", None]), tmp_path
        )
    assert captured_contents == [[(b"no",)], []]
    assert_same_rows(
        collect_rows(sink.dead_letters.read().select("content")), [(b"no",), (None,)]
    )


def test_merge_preserves_content_of_valid_message_routed_to_retry(spark, tmp_path):
    _, sink = merge_into_new_table(
        make_messages_df(spark, [VALID_MESSAGE]).withColumn("route", F.lit("retry")),
        tmp_path,
    )
    assert collect_rows(sink.waiting.read().select("content")) == [(VALID_MESSAGE,)]


def test_replay_ingests_dead_letters_matching_new_schema_once(spark, tmp_path):
    sink = make_event_sink(spark, tmp_path)
    ingest(make_messages_df(spark, MIXED_MESSAGES[:3]), sink)
    sink.target.add_columns("region string")
    for _ in range(2):
        replay_dead_letters(sink)
    assert [route for _, route, _ in outcomes(sink)] == [
        "success",
        "success",
        "failure",
    ]
    target_df = sink.target.read().select("severity", "region")
    assert_same_rows(collect_rows(target_df), [("low", None), (None, "north")])


def test_replay_splits_arrays_once(spark, tmp_path):
    sink = make_event_sink(spark, tmp_path)
    ingest(make_messages_df(spark, [b"[{},[{}]]"]), sink)
    for _ in range(2):
        replay_dead_letters(sink, IngestSettings(split_arrays=True))
    assert sink.target.read().count() == 1
    remaining_df = sink.dead_letters.read().select("element_no", "content", "reason")
    assert collect_rows(remaining_df) == [(1, b"[{}]", "not_object")]


def test_interrupted_replay_does_not_duplicate_rows(spark, tmp_path, monkeypatch):
    sink = make_event_sink(spark, tmp_path)
    ingest(make_messages_df(spark, MIXED_MESSAGES[1:2]), sink)
    sink.target.add_columns("region string")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(sink.dead_letters, "replace", lambda df: 1 / 0)
        replay_dead_letters(sink)
    replay_dead_letters(sink)
    assert sink.target.read().count() == 1 and sink.dead_letters.read().isEmpty()


def test_replay_skips_records_that_failed_csv_parsing(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "export.csv").write_text("header\n{}\n")
    sink = make_event_sink(spark, tmp_path)
    ingest(read_csv_messages(spark, str(tmp_path / "in"), SECURITY_EVENTS.names), sink)
    assert collect_rows(replay_dead_letters(sink).select("reason")) == [("bad_csv",)]
    assert sink.target.read().isEmpty()


def test_remove_duplicates_is_idempotent(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path / "table")).create("`a.b` string")
    table.append(
        spark.createDataFrame([("x",), ("x",), (None,), (None,), ("X",)], table.schema)
    )
    assert_same_rows(
        collect_rows(remove_duplicates(table)), [("x", 2), (None, 2), ("X", 1)]
    )
    assert_same_rows(
        collect_rows(remove_duplicates(table)), [("x", 1), (None, 1), ("X", 1)]
    )
    assert table.read().count() == 3


def test_extend_ledger_is_incremental_and_idempotent(spark, tmp_path):
    ledger = FolderTable(spark, str(tmp_path / "ledger")).create(BATCH_LEDGER)
    contents_by_day = [
        [VALID_MESSAGE, VALID_MESSAGE, VALID_MESSAGE],
        [b"no"],
        [VALID_MESSAGE],
    ]
    for day in (0, 1, 1, 2, 0):
        messages_df = make_messages_df(spark, contents_by_day[day], first_id=10 * day)
        messages_df = messages_df.withColumn("arrived_at", F.lit(NOON + timedelta(day)))
        extend_ledger(messages_df, ledger, IngestSettings(batch_size=2))
    entries_df = (
        ledger.read().orderBy("batch_no").select("batch_no", "n_sent", "last_offset")
    )
    assert collect_rows(entries_df) == [(0, 2, 1), (1, 1, 2), (2, 0, None), (3, 1, 3)]
