"""Test the original payload store. All malformed files and store corruption are synthetic."""

import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sluicegate import (
    FolderTable,
    IngestSettings,
    ingest,
    read_csv_messages,
    read_messages,
    read_xml_messages,
    replay_dead_letters,
    retry_waiting,
)
from sluicegate.schemas import SECURITY_EVENTS
from sluicegate.sinks import originals
from tests.support import (
    assert_same_rows,
    make_event_sink,
    make_messages_df,
    collect_rows,
)

SMALL_LIMIT_SETTINGS = IngestSettings(max_bytes=100)
LONG_JSON = b'{"payload":"' + b"\xff long " * 30 + b'"}'


@pytest.fixture(autouse=True)
def small_pieces(monkeypatch):
    monkeypatch.setattr(originals, "PIECE_BYTES", 64)


@pytest.fixture
def source(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


def restore_dead_letters(sink, source_dir):
    """Delete the source files, then yield each dead letter's file name, offset, reason and restored bytes."""
    for path in source_dir.iterdir():
        path.unlink()
    dead_letters = sink.originals.restore(str(source_dir.parent / "restored")).collect()
    assert {row.status for row in dead_letters} == {"restored"}
    assert sink.originals.pieces().agg(F.max(F.length("content"))).first()[0] <= 64
    for row in dead_letters:
        content = Path(row.restored_path.removeprefix("file:")).read_bytes()
        assert row.size_bytes == len(content)
        assert row.sha256 == hashlib.sha256(content).hexdigest()
        yield Path(row.path).name, row.byte_offset, row.reason, content


def test_oversized_payloads_are_restored_byte_for_byte(spark, tmp_path, source):
    oversized_csv = b'a,b,c,"' + b"\xff\r\n" * 70 + b'",'
    unclosed_csv = b'a,"stray\n' + b"b,c\n" * 50
    event = b"<event><payload>" + b"&lt;" * 101 + b"</payload></event>"
    truncated_xml = b"<r>" + b"<event/>" * 40
    files = {
        "a.csv": b"h\r\n" + oversized_csv + b"\r\nshort\n" + unclosed_csv,
        "b.xml": b"<r> " + event + b"<event/></r>",
        "c.xml": truncated_xml,
        "d.jsonl": b"{}\n" + LONG_JSON + b"\r\n" + b"x" * 100,
        "e.json": LONG_JSON,
    }
    for name, content in files.items():
        (source / name).write_bytes(content)
    sink = make_event_sink(spark, tmp_path)
    limits = {"max_bytes": 100, "whole_file_bytes": 100}
    for messages in (
        read_csv_messages(spark, str(source), SECURITY_EVENTS.names, **limits),
        read_xml_messages(spark, str(source), "event", **limits),
        read_messages(spark, str(source), "line", "*.jsonl", **limits),
        read_messages(spark, str(source), "file", "*.json", **limits),
    ):
        ingest(messages, sink, SMALL_LIMIT_SETTINGS)

    inline_contents = collect_rows(sink.dead_letters.read().select("content").dropna())
    assert_same_rows(inline_contents, [(b"short",), (b"x" * 100,)])
    assert sorted(restore_dead_letters(sink, source)) == [
        ("a.csv", 3, "oversize", oversized_csv),
        ("a.csv", 11 + len(oversized_csv), "bad_csv", unclosed_csv),
        ("b.xml", 4, "oversize", event),
        ("c.xml", 0, "bad_xml", truncated_xml),
        ("d.jsonl", 3, "oversize", LONG_JSON),
        ("e.json", 0, "oversize", LONG_JSON),
    ]


def test_xml_elements_are_restored_in_original_encoding(spark, tmp_path, source):
    events = ["<event a='>'><region>東京</region></event >", "<event><x/></event>"]
    expected = [("empty.xml", 0, "bad_xml", b"")]
    (source / "empty.xml").touch()
    for encoding, codec in {
        "UTF-8": "utf-8",
        "Shift_JIS": "sjis",
        "UTF-16": "utf-16-le",
    }.items():
        prolog = (
            "\ufeff" * (encoding == "UTF-16")
            + f'<?xml version="1.0" encoding="{encoding}"?>'
        )
        text = f"{prolog}<r>京<event/>{events[0]}<!-- 都 -->{events[1]}<![CDATA[]]></r>"
        (source / f"{codec}.xml").write_bytes(text.encode(codec))
        for event in events:
            offset = len(text[: text.index(event)].encode(codec))
            expected.append(
                (f"{codec}.xml", offset, "unknown_field", event.encode(codec))
            )
    sink = make_event_sink(spark, tmp_path, all_originals=True)
    ingest(read_xml_messages(spark, str(source), "event"), sink)
    assert_same_rows(restore_dead_letters(sink, source), expected)


def test_restore_reports_and_skips_dead_letters_with_missing_or_corrupt_chunks(
    spark, tmp_path, source
):
    for name in ("intact", "middle", "last", "all", "altered", "doubled", "headless"):
        (source / name).write_bytes(LONG_JSON)
    sink = make_event_sink(spark, tmp_path)
    ingest(read_messages(spark, str(source), max_bytes=100), sink, SMALL_LIMIT_SETTINGS)
    names_by_id = {
        row.letter_id: Path(row.path).name for row in sink.originals.letters().collect()
    }

    def match_rows(name, condition):
        return (
            F.col("letter_id") == next(i for i in names_by_id if names_by_id[i] == name)
        ) & F.expr(condition)

    stored_df = sink.originals.table.read()
    is_dropped = match_rows("middle", "piece_no <=> 1") | match_rows(
        "last", "piece_no <=> 3"
    )
    is_dropped |= match_rows("all", "part = 'piece'") | match_rows(
        "headless", "part = 'letter'"
    )
    content = F.when(match_rows("altered", "piece_no = 2"), F.lit(b"?" * 64)).otherwise(
        F.col("content")
    )
    corrupted_df = stored_df.filter(~is_dropped).union(
        stored_df.filter(match_rows("doubled", "piece_no = 0"))
    )
    sink.originals.table.replace(corrupted_df.withColumn("content", content))

    report = sink.originals.restore(str(tmp_path / "out")).collect()
    assert {names_by_id[row.letter_id]: row.status for row in report} == {
        "intact": "restored",
        **dict.fromkeys(("middle", "last", "all", "headless"), "missing_piece"),
        **dict.fromkeys(("altered", "doubled"), "altered_piece"),
    }
    assert [path.read_bytes() for path in (tmp_path / "out").iterdir()] == [LONG_JSON]


def test_oversized_file_is_replayed_with_higher_size_limit(spark, tmp_path, source):
    (source / "a.json").write_bytes(LONG_JSON)
    sink = make_event_sink(spark, tmp_path)
    ingest(read_messages(spark, str(source), max_bytes=100), sink, SMALL_LIMIT_SETTINGS)
    (source / "a.json").unlink()
    assert collect_rows(
        replay_dead_letters(sink, SMALL_LIMIT_SETTINGS).select("reason")
    ) == [("oversize",)]
    assert collect_rows(replay_dead_letters(sink).select("reason")) == [(None,)]
    assert collect_rows(sink.target.read().select("payload")) == [
        ("\ufffd long " * 30,)
    ]


def test_oversized_file_is_stored_once_across_sink_outage_and_retry(
    spark, tmp_path, source
):
    (source / "a.json").write_bytes(LONG_JSON)
    sink = make_event_sink(spark, tmp_path)
    ingest(make_messages_df(spark, []).select("content"), sink)
    unavailable_sink = make_event_sink(
        spark, tmp_path, FolderTable(spark, str(tmp_path / "gone"))
    )
    ingest(
        read_messages(spark, str(source), max_bytes=100),
        unavailable_sink,
        SMALL_LIMIT_SETTINGS,
    )
    assert list(restore_dead_letters(sink, source)) == [
        ("a.json", 0, "sink_unavailable", LONG_JSON)
    ]
    retry_waiting(sink, SMALL_LIMIT_SETTINGS)
    assert collect_rows(sink.outcomes().select("reason")) == [("oversize",)]
    assert sink.originals.letters().count() == 1
    assert collect_rows(replay_dead_letters(sink).select("reason")) == [(None,)]


def test_small_dead_letter_batch_is_copied_by_single_task(spark, tmp_path, source):
    (source / "a.jsonl").write_bytes(b"no\n" * 30)
    sink = make_event_sink(spark, tmp_path, all_originals=True)
    ingest(read_messages(spark, str(source), "line"), sink)
    assert sink.originals.letters().count() == 30
    assert len(list(tmp_path.glob("originals/commit_id=*/part=letter/*.parquet"))) == 1
