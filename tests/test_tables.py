from itertools import count

import pytest
from pyspark.sql import functions as F

from sluicegate import (
    CatalogTable,
    FolderTable,
    NonRetriableError,
    SettingsError,
    session,
)
from sluicegate.filesystem import FileSystem
from sluicegate.session import SHARED_DIR_CONF, Workspace, materialize
from sluicegate.sinks.maintenance import compact, estimate_row_size
from sluicegate.sinks.upserts import TOMBSTONE_COLUMN, UpsertTable
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def table(spark, tmp_path):
    return FolderTable(spark, str(tmp_path / "table")).create(
        "id bigint not null, label string"
    )


def test_new_table_is_empty_and_preserves_nullability(spark, table):
    reopened = FolderTable(spark, table.path)
    assert collect_rows(reopened.read()) == []
    assert [field.nullable for field in reopened.schema] == [False, True]


def test_append_is_idempotent_per_commit_id(spark, table):
    for commit_id in ("a", "a", None):
        table.append(spark.range(2), commit_id)
    assert_same_rows(collect_rows(table.read()), [(0, None), (1, None)] * 2)
    assert spark.read.parquet(table.path).count() == 4


@pytest.mark.parametrize(
    "at_once", [False, True], ids=["in turn", "at the same instant"]
)
def test_first_commit_wins_when_writes_share_a_commit_id(
    spark, table, monkeypatch, at_once
):
    (commit_slow,), (commit_fast,) = (table.send(spark.range(n), "a") for n in (2, 3))
    assert table.read().isEmpty() and not table.has_commit("a")
    commit_fast()
    with monkeypatch.context() as patch:
        if at_once:
            patch.setattr(FileSystem, "exists", lambda *_: False)
        commit_slow()
    assert table.read().count() == 3 and table.send(spark.range(9), "a") == []


def test_failed_append_is_atomic_and_can_be_retried(spark, table):
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "if(id < 7, id, raise_error('disk')) as id"
    )
    with pytest.raises(Exception, match="disk"):
        table.append(failing_df, "a")
    assert table.read().isEmpty()
    table.append(spark.range(8), "a")
    assert table.read().count() == 8


def test_append_matches_columns_by_name_and_rejects_unknown_columns(spark, table):
    table.append(spark.sql("select 'x' as label, 1 as id"))
    with pytest.raises(NonRetriableError, match="other"):
        table.append(spark.sql("select 2 as id, 'y' as other"))
    table.add_columns("other string")
    table.append(spark.sql("select 2 as id, 'y' as other"))
    assert_same_rows(collect_rows(table.read()), [(1, "x", None), (2, None, "y")])


def test_create_rejects_existing_non_table_directory(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(NonRetriableError):
        FolderTable(spark, str(tmp_path / "plain")).create("id bigint")


def test_compaction_preserves_rows_and_backs_up_old_files(spark, table):
    for n in range(3):
        table.append(spark.range(n, n + 1))
    backup_path = compact(table)
    assert len(table.commit_ids()) == 1
    assert_same_rows(
        collect_rows(table.read()), collect_rows(FolderTable(spark, backup_path).read())
    )
    assert table.read().count() == 3


def test_append_stays_idempotent_after_compaction(spark, table):
    for commit_id in ("a", "b", "a", "b"):
        table.append(spark.range(1), commit_id)
        compact(table)
    assert table.read().count() == 2


def test_compaction_writes_evenly_sized_files(spark, table):
    for n in range(3):
        table.append(
            spark.range(200).selectExpr(
                "id % 2 as id", f"repeat('x', id % {n + 9}) as label"
            )
        )
    rows_before = collect_rows(table.read())
    compact(table, file_bytes=2000)
    assert_same_rows(collect_rows(table.read()), rows_before)
    file_sizes_df = (
        table.read()
        .groupBy("_metadata.file_name")
        .agg(F.sum(estimate_row_size(table.schema)))
    )
    _, *sizes = sorted(size for _, size in collect_rows(file_sizes_df))
    assert len(sizes) == 3 and all(abs(size - 2000) <= 18 for size in sizes)


@pytest.mark.parametrize("failing", range(6))
def test_replace_is_atomic_when_any_rename_fails(spark, table, monkeypatch, failing):
    table.append(spark.range(1), "a")
    table.replace(table.read())
    table.append(spark.range(1), "b")
    original_rename = FileSystem.rename
    call_counter = count()

    def failing_rename(fs, source, destination):
        if next(call_counter) == failing:
            raise OSError("made-up crash")
        original_rename(fs, source, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(FileSystem, "rename", failing_rename)
        table.replace(spark.range(5))
    reopened = FolderTable(spark, table.path).create("id bigint, label string")
    assert reopened.read().count() == (5 if failing > 3 else 2)
    assert reopened.has_commit("a") and reopened.has_commit("b")
    reopened.replace(spark.range(7))
    assert reopened.read().count() == 7 and reopened.has_commit("a")


def test_catalog_table_append_is_idempotent_without_commit_column(spark, tmp_path):
    table_name = "spark_catalog.default.plain_commit_test"
    CatalogTable(spark, table_name).create("id bigint", path=str(tmp_path / "a table"))
    for commit_id in ("a", "a", "b"):
        CatalogTable(spark, table_name).append(spark.range(2), commit_id)
    assert (
        spark.table(table_name).columns == ["id"]
        and CatalogTable(spark, table_name).read().count() == 4
    )


def test_workspace_cleans_up_its_directories_except_retained_data(
    spark, monkeypatch, tmp_path
):
    (tmp_path / "foreign").mkdir()
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    with Workspace(spark):
        with Workspace(spark) as inner_workspace:
            retained_df = inner_workspace.keep(
                materialize(spark.range(3), "scratch"), "kept"
            )
        assert retained_df.count() == 3
        assert sorted(path.name.split("-")[0] for path in tmp_path.iterdir()) == [
            "foreign",
            "kept",
        ]
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]


def test_append_rejects_path_traversal_in_commit_id(spark, table):
    with pytest.raises(SettingsError):
        table.append(spark.range(1), "x/../../elsewhere")


def test_catalog_table_append_is_idempotent_with_commit_column(spark, tmp_path):
    table = CatalogTable(spark, "spark_catalog.default.commit_test")
    with pytest.raises(NonRetriableError):
        table.read()
    table.create("id bigint, commit_id string", path=str(tmp_path / "table"))
    for commit_id in ("a", "a", "b"):
        table.append(spark.range(2), commit_id)
    assert table.schema.names == ["id"]
    assert table.read().count() == 4


def test_upsert_keeps_latest_row_across_updates_deletes_and_compaction(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(rows, "lane int, item int, value string")

    table = UpsertTable(spark, str(tmp_path / "table"), ["lane", "item"])
    table.create("lane int, item int, value string")
    table.upsert(make_df((1, 1, "old"), (1, 2, "gone"), (2, 1, "other lane")), "z")
    updates_df = make_df((1, 1, None), (1, 2, None), (1, 3, "new"))
    table.upsert(updates_df.withColumn(TOMBSTONE_COLUMN, F.col("item") == 2), "y")
    table.upsert(make_df((1, 1, "replayed")), "z")
    expected = [(1, 1, None), (1, 3, "new"), (2, 1, "other lane")]
    assert_same_rows(collect_rows(table.read()), expected)

    table.compact()
    table.upsert(make_df((1, 2, "back")), "x")
    assert_same_rows(collect_rows(table.read()), [*expected, (1, 2, "back")])


def test_materialize_writes_to_configured_shared_directory(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert all(spark.conf.get(SHARED_DIR_CONF) in path for path in files)
