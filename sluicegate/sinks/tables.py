"""Table implementations that a sink can write to.

Appends are idempotent: each carries a commit id, and appending the same id again is a no-op. This
lets a stream replay a micro-batch, or an operator rerun a job, without duplicating rows.

An append has two phases. The *send* writes the data, and its duration depends on the volume. The
*confirmation* commits it to the table, and should be fast regardless of volume.
"""

import hashlib
import json
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from contextlib import suppress
from functools import cached_property, partial
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sluicegate.failures import NonRetriableError
from sluicegate.filesystem import FileSystem
from sluicegate.functions.names import quoted_col
from sluicegate.session import run_until_commit
from sluicegate.settings import SettingsError

COMMIT_COLUMN = "commit_id"
COMMIT_ID_PATTERN = "[A-Za-z0-9][A-Za-z0-9_.-]*"

# Contains an empty marker folder for each commit made before the table was rewritten.
_EARLIER_COMMITS = "_earlier_commits"
# File that stores the suffix of the backup folder created when the table was rewritten.
_FORMER = "_former"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


# Blocks until the sent rows are committed, and raises if the table rejects them.
Confirmation = Callable[[], object]


class Table(ABC):
    """The interface that a sink's target must implement."""

    @property
    @abstractmethod
    def schema(self) -> StructType:
        """The declared schema. Raises :class:`NonRetriableError` if the table does not exist."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the currently committed rows."""

    @abstractmethod
    def has_commit(self, commit_id: str) -> bool:
        """Return whether ``commit_id`` has been committed."""

    @abstractmethod
    def send(self, df: DataFrame, commit_id: str) -> list[Confirmation]:
        """Write ``df`` in one action, matching columns by name, and return pending confirmations.

        If the table already has ``commit_id``, ``df`` is not evaluated and the list is empty. If
        several sends share an id, only the first to be confirmed is committed.
        """

    def open(self) -> StructType:
        """Connect to the table, reconnecting if closed, and return its schema. Raises on failure."""
        return self.schema

    def append(self, df: DataFrame, commit_id: str | None = None) -> bool:
        """Send ``df`` and wait for the commit with no timeout. Return whether anything was sent."""
        confirmations = self.send(df, commit_id or new_commit_id())
        for confirm in confirmations:
            confirm()
        return bool(confirmations)


def new_commit_id() -> str:
    return uuid.uuid4().hex


def _validate_commit_id(commit_id: str) -> str:
    if not re.fullmatch(COMMIT_ID_PATTERN, commit_id):
        raise SettingsError(
            f"A commit id must have the form {COMMIT_ID_PATTERN}: {commit_id!r}"
        )
    return commit_id


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast ``df`` to ``schema``. Missing columns become null; extra columns raise."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    if extra_columns := sorted(set(df.columns) - set(schema.names)):
        raise NonRetriableError(f"The table has no column for {extra_columns}")

    def conform_column(field: StructField) -> Column:
        column = quoted_col(field.name) if field.name in df.columns else F.lit(None)
        return column.cast(field.dataType).alias(field.name)

    return df.select([conform_column(field) for field in schema.toNullable()])


class FolderTable(Table):
    """A Parquet table with one ``commit_id=`` partition per append.

    Appends are atomic: each is written to a staging folder and then renamed into place. Nothing is
    ever overwritten or deleted. Any Spark session can read the folder as plain Parquet.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, self.path)
        self._finish_replacement()

    def _definitions(self) -> list[str]:
        names = self._files.names(f"{self.path}/_schema")
        return (
            self._definitions() if not names and self._finish_replacement() else names
        )

    def _definition(self) -> tuple[StructType, list[str]]:
        versions = [name for name in self._definitions() if name.endswith(".json")]
        if not versions:
            raise NonRetriableError(f"There is no table at {self.path}")
        definition = json.loads(
            self._files.read_text(f"{self.path}/_schema/{versions[-1]}")
        )
        return StructType.fromJson(definition["schema"]), definition["partition_by"]

    def _define(self, schema: StructType, partition_by: Sequence[str]) -> None:
        if COMMIT_COLUMN in schema.names:
            raise NonRetriableError(f"The column name {COMMIT_COLUMN} is reserved")
        definition = {"schema": schema.jsonValue(), "partition_by": list(partition_by)}
        version_path = f"{self.path}/_schema/{len(self._definitions()):08d}"
        self._files.write_text(f"{version_path}.draft", json.dumps(definition))
        self._files.rename(f"{version_path}.draft", f"{version_path}.json")

    def exists(self) -> bool:
        return any(name.endswith(".json") for name in self._definitions())

    def create(
        self, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> Self:
        """Create the table if it does not exist. Unlike plain Parquet, it preserves ``NOT NULL``."""
        if self.exists():
            return self
        if any(
            not name.startswith(("_", ".")) for name in self._files.names(self.path)
        ):
            raise NonRetriableError(
                f"{self.path} holds files that are not part of a table"
            )
        self._define(_as_struct(schema), partition_by)
        return self

    def add_columns(self, columns: StructType | str) -> None:
        """Add any missing ``columns`` to the schema. They read as null for existing rows.

        Raises if a column already exists with a different type.
        """
        schema, partition_by = self._definition()
        new_fields = []
        for field in _as_struct(columns).toNullable():
            if field.name not in schema.names:
                new_fields.append(field)
            elif field.simpleString() != schema[field.name].simpleString():
                existing_field = schema[field.name].simpleString()
                raise NonRetriableError(
                    f"{self.path} has {existing_field}, not {field.simpleString()}"
                )
        if new_fields:
            self._define(StructType([*schema, *new_fields]), partition_by)

    def make_room_for(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Self:
        """Create the table or evolve its schema so that ``df`` can be appended."""
        if self.exists():
            self.add_columns(df.schema)
            return self
        return self.create(df.schema.toNullable(), partition_by)

    @property
    def schema(self) -> StructType:
        return self._definition()[0]

    def read(self, commit_ids: Sequence[str] | None = None) -> DataFrame:
        """Return all committed rows, or those of any ``commit_ids`` not rewritten since."""
        schema = self.schema
        read_schema = StructType(
            [*schema.toNullable(), StructField(COMMIT_COLUMN, StringType())]
        )
        df = self.spark.read.schema(read_schema).parquet(self.path)
        if commit_ids is not None:
            df = df.filter(F.col(COMMIT_COLUMN).isin(list(commit_ids)))
        # Spark moves partition columns to the end, so the declared order has to be restored.
        return df.select([quoted_col(name) for name in schema.names])

    def commit_ids(self) -> list[str]:
        prefix = f"{COMMIT_COLUMN}="
        names = self._files.names(self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def fingerprint(self, *context: object) -> str:
        """Return a deterministic commit id derived from the table's commits and ``context``."""
        return hashlib.sha256(repr((self.commit_ids(), context)).encode()).hexdigest()[
            :32
        ]

    def has_commit(self, commit_id: str) -> bool:
        """Return whether ``commit_id`` was ever appended, even before the table was rewritten."""
        commit_paths = (
            self._commit_folder(commit_id),
            f"{self.path}/{_EARLIER_COMMITS}/{commit_id}",
        )
        return any(map(self._files.exists, commit_paths))

    def _commit_folder(self, commit_id: str) -> str:
        return f"{self.path}/{COMMIT_COLUMN}={_validate_commit_id(commit_id)}"

    def send(self, df: DataFrame, commit_id: str) -> list[Confirmation]:
        schema, partition_by = self._definition()
        if self.has_commit(commit_id):
            return []
        staging_path = f"{self.path}/_staging/_{new_commit_id()}"
        # The rename already signals completion, so a _SUCCESS marker would only add overhead.
        writer = conform_to_schema(df, schema).write.option(
            _SUCCESS_MARKER_CONF, "false"
        )
        writer.partitionBy(partition_by).parquet(staging_path)
        return [partial(self.publish, staging_path, commit_id)]

    def publish(self, staging_path: str, commit_id: str) -> None:
        """Commit a folder of staged Parquet files, unless the table already has ``commit_id``.

        If two writes with the same id race on the rename, the second folder ends up nested inside
        the first. Its name should start with ``_`` so that readers ignore it there.
        """
        if not self.has_commit(commit_id):
            with suppress(FileExistsError):
                self._files.rename(staging_path, self._commit_folder(commit_id))

    def replace(self, df: DataFrame) -> str:
        """Replace the table's contents with ``df``, which may be derived from this table.

        Nothing is deleted: the old data is moved to a sibling backup folder, whose path is
        returned. Stop other writers first. Previously read DataFrames become stale.

        That move is the commit point. A crash before it leaves the table unchanged; after a crash
        past it, the replacement is completed the next time the table is opened.
        """
        suffix = new_commit_id()
        new_table = FolderTable(self.spark, f"{self.path}.next-{suffix}")
        new_table.create(*self._definition()).append(df)
        self._files.make_folder(f"{self.path}/{_EARLIER_COMMITS}")
        for commit_id in self.commit_ids():
            self._files.make_folder(f"{self.path}/{_EARLIER_COMMITS}/{commit_id}")

        ready_path = f"{self.path}.ready"
        backup_path = f"{self.path}.former-{suffix}"
        self._files.write_text(f"{new_table.path}/{_FORMER}", suffix)
        if self._files.exists(ready_path):
            self._files.rename(ready_path, f"{self.path}.abandoned-{suffix}")
        self._files.rename(new_table.path, ready_path)
        self._files.rename(self.path, backup_path)
        self._finish_replacement()
        return backup_path

    def _finish_replacement(self) -> bool:
        """Swap in the new data if the old data has been moved out. Return whether it swapped."""
        ready_path = f"{self.path}.ready"
        if self._files.exists(self.path) or not self._files.exists(ready_path):
            return False
        suffix = self._files.read_text(f"{ready_path}/{_FORMER}")
        commits_path = f"{self.path}.former-{suffix}/{_EARLIER_COMMITS}"
        if self._files.exists(commits_path):
            self._files.rename(commits_path, f"{ready_path}/{_EARLIER_COMMITS}")
        self._files.rename(ready_path, self.path)
        return True


class CatalogTable(Table):
    """A table of the session's catalog, such as ``lake.guard.events``, in any writable format.

    Commits are recorded in the hidden folder ``_commits`` at the table's location, so a finished
    append is never repeated and the table needs no column for it. Only a crash between the insert
    and its record repeats that one append. A string column ``commit_id`` closes this gap too: the
    table is then searched for the id, after such a crash, or always if it has no location.

    An insert cannot be kept from landing. While one is unanswered, sending its id again therefore
    inserts nothing and waits for that same insert.
    """

    _unanswered: ClassVar[dict[tuple[str, str], Future]] = {}

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def create(
        self, schema: StructType | str, source: str = "parquet", **options: str
    ) -> Self:
        """Create the table if it does not exist."""
        if not self.spark.catalog.tableExists(self.name):
            self.spark.catalog.createTable(
                self.name, source=source, schema=_as_struct(schema), **options
            )
        return self

    def _stored(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name):
            raise NonRetriableError(f"There is no table named {self.name}")
        # A streaming query appends through its own session, so refresh to see its writes.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    @property
    def schema(self) -> StructType:
        return self.read().schema

    def read(self) -> DataFrame:
        return self._stored().drop(COMMIT_COLUMN)

    @cached_property
    def _commits(self) -> str | None:
        metadata_df = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": self.name}
        )
        locations = [
            row.data_type for row in metadata_df.collect() if row.col_name == "Location"
        ]
        return f"{locations[-1]}/_commits" if locations else None

    def _is_marked(self, commit_id: str, state: str) -> bool:
        marker_path = f"{self._commits}/{_validate_commit_id(commit_id)}.{state}"
        return bool(self._commits) and FileSystem(self.spark, marker_path).exists(
            marker_path
        )

    def _mark(self, commit_id: str, state: str) -> None:
        if self._commits and not self._is_marked(commit_id, state):
            marker_path = f"{self._commits}/{commit_id}.{state}"
            FileSystem(self.spark, marker_path).write_text(marker_path, "")

    def has_commit(self, commit_id: str) -> bool:
        if self._is_marked(commit_id, "done"):
            return True
        if self._commits and not self._is_marked(commit_id, "begun"):
            return False
        table_df = self._stored()
        matches_commit = F.col(COMMIT_COLUMN) == commit_id
        return (
            COMMIT_COLUMN in table_df.columns
            and not table_df.filter(matches_commit).isEmpty()
        )

    def send(self, df: DataFrame, commit_id: str) -> list[Confirmation]:
        table_df = self._stored()
        key = (self._commits or self.name, commit_id)

        def insert() -> None:
            output_df = df
            if COMMIT_COLUMN in table_df.columns:
                output_df = df.withColumn(COMMIT_COLUMN, F.lit(commit_id))
                self._mark(commit_id, "begun")
            conform_to_schema(output_df, table_df.schema).write.insertInto(self.name)
            self._mark(commit_id, "done")

        for pending_key, future in list(self._unanswered.items()):
            if future.done():
                self._unanswered.pop(pending_key, None)
        if not (insert_future := self._unanswered.get(key)):
            if self.has_commit(commit_id):
                return []
            insert_future = self._unanswered[key] = run_until_commit(
                df.sparkSession, insert
            )
        return [insert_future.result]


def open_table(spark: SparkSession, target: str) -> FolderTable | CatalogTable:
    """Return a folder table if ``target`` contains a slash, otherwise a catalog table."""
    if not target or all(character <= " " for character in target):
        raise SettingsError("target must name a table")
    return FolderTable(spark, target) if "/" in target else CatalogTable(spark, target)
