"""Upsert tables with one current row per key, for results that a stream updates over time."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicegate.filesystem import FileSystem
from sluicegate.sinks.tables import FolderTable

TOMBSTONE_COLUMN = "_removed"
_VERSION_COLUMN = "_version"


class UpsertTable:
    """An append-only changelog, merged on read to the latest version of each key.

    The cost of an upsert scales with the number of changed rows, not with the table size.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.keys = list(keys)
        self._changes = FolderTable(spark, path)
        self._files = FileSystem(spark, path)

    def create(self, columns: str) -> Self:
        """Create the table from a DDL column list if it does not exist."""
        self._changes.create(
            f"{columns}, {TOMBSTONE_COLUMN} boolean, {_VERSION_COLUMN} int"
        )
        return self

    def _values(self, df: DataFrame) -> list[str]:
        return [name for name in df.columns if name not in self.keys]

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        changelog_df = self._changes.read()
        return (
            changelog_df.groupBy(*self.keys)
            .agg(
                F.max_by(F.struct(*self._values(changelog_df)), _VERSION_COLUMN).alias(
                    "_latest"
                )
            )
            .filter(f"_latest.{TOMBSTONE_COLUMN} is not true")
            .select(*self.keys, "_latest.*")
            .drop(TOMBSTONE_COLUMN, _VERSION_COLUMN)
        )

    def upsert(self, df: DataFrame, commit_id: str) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same keys.

        A row whose optional ``TOMBSTONE_COLUMN`` is true deletes its key instead.
        """
        # Every commit adds a folder entry, so the version increases across streams and checkpoints.
        version = self._files.count(self._changes.path)
        self._changes.append(df.withColumn(_VERSION_COLUMN, F.lit(version)), commit_id)

    def compact(self) -> str:
        """Compact the changelog to its current rows and return the backup path. Stop the stream first."""
        return self._changes.replace(self.read().withColumn(_VERSION_COLUMN, F.lit(0)))


class HighWaterMarkTable(UpsertTable):
    """An upsert table that keeps the maximum value ever written to each column, per key.

    Writers can therefore append new values without reading the current state.
    """

    def read(self) -> DataFrame:
        changelog_df = self._changes.read().drop(TOMBSTONE_COLUMN, _VERSION_COLUMN)
        max_exprs = (F.max(name).alias(name) for name in self._values(changelog_df))
        return changelog_df.groupBy(*self.keys).agg(*max_exprs)


class ReportedErrorTable(UpsertTable):
    """An upsert table keyed by ``error_seq`` that keeps each error's row with the lowest ``seq``.

    A late-arriving row can only move an error's end earlier, so write order does not matter.
    """

    def _earliest(self) -> DataFrame:
        changelog_df = self._changes.read()
        earliest_row = F.min_by(F.struct(*self._values(changelog_df)), "seq").alias(
            "_earliest"
        )
        return (
            changelog_df.groupBy(*self.keys)
            .agg(earliest_row)
            .select(*self.keys, "_earliest.*")
        )

    def read(self) -> DataFrame:
        return (
            self._earliest()
            .filter(f"not {TOMBSTONE_COLUMN}")
            .drop("error_seq", TOMBSTONE_COLUMN, _VERSION_COLUMN)
        )

    def compact(self) -> str:
        """Compact the changelog, keeping tombstones so later triggers cannot report removed errors."""
        return self._changes.replace(self._earliest())
