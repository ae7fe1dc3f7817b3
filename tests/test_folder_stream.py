"""Test streaming from a watched folder. All crashes are simulated."""

from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from sluicegate import (
    FolderTable,
    IngestSettings,
    SettingsError,
    ingest_stream,
    read_messages,
    stream_messages,
    watch_drop_folder,
)
from sluicegate.sources import folder_stream
from sluicegate.sources.folder_stream import FolderReader, WatchConfig
from sluicegate.streaming import drop_folder
from tests.support import (
    FlakyTable,
    assert_same_rows,
    make_event_sink,
    collect_rows,
    wait_until,
)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


def drop(folder, files):
    """Write each file into the folder atomically."""
    for name, content in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder.parent / "upload").write_bytes(content)
        (folder.parent / "upload").rename(folder / name)


def list_relative_paths(folder):
    return sorted(
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    )


class ReaderDriver:
    """Call a stream reader as Spark does, tracking the last offset like a checkpoint."""

    def __init__(self, folder, **options):
        (folder.parent / "ledger").mkdir()
        self.watch = WatchConfig(
            f"file:{folder}", f"file:{folder.parent}/ledger", **options
        )
        self.restart()
        self.offset = self.reader.initialOffset()

    def restart(self):
        self.reader = FolderReader(self.watch)

    def files(self, start, end):
        partitions = self.reader.partitions(start, end)
        return [
            file["path"].rpartition("/")[2]
            for partition in partitions
            for file in partition.value
        ]

    def drain(self):
        batches = []
        while (end := self.reader.latestOffset()) != self.offset:
            assert self.reader.latestOffset() == end
            batches.append(self.files(self.offset, end))
            self.offset = end
        return [batch for batch in batches if batch]


def test_trigger_respects_max_files_and_max_bytes(folder):
    sizes = {
        f"{n}": size for n, size in enumerate([0, 0, 0, 0, 0, 1, 4, 5, 6, 10, 11, 99])
    }
    drop(folder, {name: b"x" * size for name, size in sizes.items()})
    batches = ReaderDriver(folder, max_files=3, max_bytes=10).drain()
    assert sorted(name for batch in batches for name in batch) == sorted(sizes)
    assert all(
        len(b) == 1 or (len(b) <= 3 and sum(map(sizes.get, b)) <= 10) for b in batches
    )


def test_restart_replays_same_files_without_duplicates(folder, monkeypatch):
    monkeypatch.setattr(folder_stream, "SLICES_PER_SUMMARY", 3)
    driver = ReaderDriver(folder, max_files=1)
    for n in range(8):
        drop(folder, {f"a{n}": b""})
        end = driver.reader.latestOffset()
        assert driver.files(driver.offset, end) == [f"a{n}"]
        driver.restart()
        drop(folder, {f"b{n}": b"", "a0": b"changed" * n})
        assert driver.files(driver.offset, end) == [f"a{n}"]
        driver.offset = end
        assert driver.drain() == [[f"b{n}"]]


def test_drained_folder_stops_tracking_removed_files(folder):
    driver = ReaderDriver(folder, is_drained=True)
    for content in (b"1", b"22"):
        drop(folder, {"a": content})
        assert driver.drain() == [["a"]]
    (folder / "a").rename(folder.parent / "archived")
    assert driver.drain() == []
    (folder.parent / "archived").rename(folder / "a")
    assert driver.drain() == [["a"]]


def test_streaming_read_matches_batch_read(spark, tmp_path, folder):
    stream = stream_messages(spark, str(folder), max_bytes=9)
    writer = stream.writeStream.format("memory").queryName("live_folder")
    query = writer.option("checkpointLocation", str(tmp_path / "checkpoint")).start()
    arrivals = [
        {"empty.json": b""},
        {"_b.json": b"{}"},
        {".d/.c": b"[]"},
        {"a b%": b"x" * 10},
    ]
    try:
        for n, files in enumerate(arrivals, 1):
            drop(folder, files)
            wait_until(lambda: spark.table("live_folder").count() == n)
    finally:
        query.stop()
    expected = collect_rows(read_messages(spark, str(folder), max_bytes=9))
    assert_same_rows(collect_rows(spark.table("live_folder")), expected)


def test_recreated_stream_resumes_from_checkpoint(spark, tmp_path, folder):
    sink = make_event_sink(spark, tmp_path)
    for name in ("a", "b"):
        drop(folder, {name: b"{}"})
        stream = stream_messages(spark, str(folder))
        ingest_stream(stream, sink, str(tmp_path / "checkpoint")).awaitTermination()
    assert sink.target.read().count() == 2


@pytest.fixture
def drain(spark, tmp_path, folder):
    """Return a function that starts ingesting the folder into a sink and archiving its files."""
    return partial(
        watch_drop_folder,
        spark,
        str(folder),
        register=FolderTable(spark, str(tmp_path / "files")),
        checkpoint=str(tmp_path / "checkpoint"),
        formats=drop_folder.FORMATS,
        archive=str(tmp_path / "archive"),
    )


def test_watcher_ingests_and_archives_all_formats(spark, tmp_path, folder, drain):
    files = {
        "a.json": b'{"severity":"json"}',
        "large.json": b"{" + b" " * 200 + b"}",
        "sub/_b.jsonl": b'{"severity":"jsonl"}\nno',
        ".c.csv": b"header\n,,csv,,\n1,2",
        "d.xml": b"<r><event><severity>xml</severity></event></r>",
    }
    ignored_files = {"e.JSON": b"{}", "f.json.part": b"{}"}
    sink = make_event_sink(spark, tmp_path)
    drop(folder, files | ignored_files)
    query = drain(
        sink, settings=IngestSettings(max_bytes=100), interval="50 milliseconds"
    )
    try:
        for new_files in ({}, {"a.json": b""}):
            drop(folder, new_files)
            wait_until(
                lambda: query.exception()
                or list_relative_paths(folder) == sorted(ignored_files)
            )
    finally:
        query.stop()
    severities = sorted(
        severity for (severity,) in collect_rows(sink.target.read().select("severity"))
    )
    assert severities == ["csv", "json", "jsonl", "xml"]
    dead_letters = collect_rows(sink.dead_letters.read().select("content"))
    assert_same_rows(dead_letters, [(None,), (b"no",), (b"1,2",), (b"",)])
    assert collect_rows(sink.originals.contents(999).select("content")) == [
        (files["large.json"],)
    ]
    first_archive, second_archive = sorted((tmp_path / "archive").iterdir())
    assert {
        name: (first_archive / name).read_bytes()
        for name in list_relative_paths(first_archive)
    } == files
    assert list_relative_paths(second_archive) == ["a.json"]


def test_archives_only_after_commit_and_crash_during_move_creates_no_duplicates(
    spark, tmp_path, folder, drain, monkeypatch
):
    drop(folder, {"a.json": b"{}", "b.json": b"no"})
    sink = make_event_sink(
        spark, tmp_path, FlakyTable(spark, tmp_path / "events", OSError())
    )
    original_move = drop_folder._move

    def move_one_and_crash(files, *args):
        original_move(files.filter("endswith(path, 'a.json')"), *args)
        raise OSError("crash")

    with monkeypatch.context() as patch:
        patch.setattr(drop_folder, "_move", move_one_and_crash)
        for remaining_files in (["a.json", "b.json"], ["b.json"]):
            with pytest.raises(StreamingQueryException):
                drain(sink).awaitTermination()
            assert list_relative_paths(folder) == remaining_files
    drain(sink).awaitTermination()
    assert list_relative_paths(folder) == []
    assert_same_rows(
        collect_rows(sink.outcomes().select("route")), [("success",), ("failure",)]
    )
    assert sink.target.read().count() == 1


def test_rejects_archive_inside_watched_folder(spark, tmp_path, folder, drain):
    with pytest.raises(SettingsError, match="outside"):
        drain(make_event_sink(spark, tmp_path), archive=str(folder / "done"))


def test_validation_plan_is_built_once_across_triggers(
    spark, tmp_path, folder, monkeypatch
):
    validate_spy = Mock(wraps=drop_folder.validate)
    monkeypatch.setattr(drop_folder, "validate", validate_spy)
    drop(
        folder,
        {"a.json": b"{}", "b.json": b"", "c.jsonl": b"{}\nno\n{}", "d.jsonl": b""},
    )
    sink = make_event_sink(spark, tmp_path)
    file_registry = FolderTable(spark, str(tmp_path / "files"))
    checkpoint = str(tmp_path / "checkpoint")
    watch_drop_folder(
        spark, str(folder), sink, file_registry, checkpoint, 1
    ).awaitTermination()
    file_outcomes = drop_folder.summarize_file_outcomes(sink, file_registry).collect()
    counts = {
        row.path.rpartition("/")[2]: (row.n_success, row.n_failure)
        for row in file_outcomes
    }
    assert counts == {
        "a.json": (1, 0),
        "b.json": (0, 1),
        "c.jsonl": (2, 1),
        "d.jsonl": (0, 0),
    }
    assert (
        len({row.trigger_no for row in file_outcomes}) == 4
        and validate_spy.call_count == 1
    )


def test_mixed_large_and_small_files_are_ingested_exactly_once(spark, tmp_path, folder):
    drop(folder, {"small.jsonl": b"{}\nno", "large.jsonl": b"{}\n" * 20 + b"no"})
    sink = make_event_sink(spark, tmp_path)
    file_registry = FolderTable(spark, str(tmp_path / "files"))
    storage_args = (sink, file_registry, str(tmp_path / "checkpoint"))
    watch_drop_folder(
        spark, str(folder), *storage_args, whole_file_bytes=10
    ).awaitTermination()
    file_outcomes = drop_folder.summarize_file_outcomes(sink, file_registry).select(
        "n_success", "n_failure"
    )
    assert_same_rows(collect_rows(file_outcomes), [(1, 1), (20, 1)])
