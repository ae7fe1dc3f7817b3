import pytest

from sluicegate import FolderTable, cli
from tests.support import collect_rows, sample_dir


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_ingests_directory_and_replays_dead_letters(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.jsonl").write_text('{"id":1}\n{"id":2,"note":"new"}\n')
    sink_args = ["--target", tmp_path / "table", "--stores", tmp_path / "stores"]
    table = FolderTable(spark, str(tmp_path / "table"))

    run(
        "ingest",
        tmp_path / "in",
        "--format",
        "jsonl",
        "--create",
        "id bigint",
        *sink_args
    )
    assert collect_rows(table.read()) == [(1,)]
    run("replay", "--unknown-fields", "ignore", *sink_args)
    assert sorted(collect_rows(table.read())) == [(1,), (2,)]


def test_watch_ingests_available_files(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text('[{"id":1},{"id":2}]')
    sink_args = [
        "--target",
        tmp_path / "table",
        "--stores",
        tmp_path / "stores",
        "--create",
        "id int",
    ]
    run("watch", tmp_path / "in", "--split-arrays", *sink_args)
    assert FolderTable(spark, str(tmp_path / "table")).read().count() == 2


def test_archives_input_files_and_restores_failed_records(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("name\nsound\ntoo,wide\n")
    store_args = ["--stores", tmp_path / "stores"]
    sink_args = [
        "--target",
        tmp_path / "table",
        *store_args,
        "--create",
        "name string",
        "--all-originals",
    ]
    run(
        "watch",
        tmp_path / "in",
        "--formats",
        "csv",
        "--archive",
        tmp_path / "archive",
        *sink_args
    )
    run("restore", tmp_path / "restored", *store_args)
    assert list((tmp_path / "in").iterdir()) == []
    assert [path.read_text() for path in (tmp_path / "restored").iterdir()] == [
        "too,wide"
    ]


def test_invalid_setting_exits_with_error_message(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("replay", "--target", tmp_path, "--stores", tmp_path, "--max-size", "1 MiB")
    assert "max_size" in capsys.readouterr().err


def test_job_is_listed_and_writes_output(spark, run, tmp_path, capsys):
    run("jobs")
    assert "check_settings" in capsys.readouterr().out
    run("run", "check_settings", sample_dir("sf0.001"), "--output-dir", tmp_path)
    assert spark.read.parquet(str(tmp_path / "check_settings")).count() > 0
