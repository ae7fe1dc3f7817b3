"""Shared helpers for loading test data and comparing results."""

import os
import time
from collections import Counter
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from sluicegate.schemas import MESSAGES, SECURITY_EVENTS
from sluicegate.sinks.sink import Sink
from sluicegate.sinks.tables import FolderTable

NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)


def sample_dir(scale="sf0.01"):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


class Tables:
    """Look up a directory's Parquet tables by name, each as a list of dicts."""

    def __init__(self, data_dir):
        self.data_dir = data_dir

    def __getitem__(self, name):
        return _read_table(self.data_dir, name)


@cache
def _read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df):
    """Collect rows as tuples, with UTC timestamps regardless of the system or session time zone."""
    return _to_tuples(df.toArrow())


def run_sql(sql, data_dir):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        table = connection.sql(sql).to_arrow_table()
    return table.column_names, _to_tuples(table)


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.items()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual = Counter(map(_to_hashable, actual))
    expected = Counter(map(_to_hashable, expected))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus: {[str(row)[:300] for row in unexpected[:3]]}\n"
        f"{len(missing)} missing: {[str(row)[:300] for row in missing[:3]]}"
    )


def make_messages_df(spark, payloads, lane=1, first_id=0):
    """Build a DataFrame with one message per payload and sequential record IDs."""
    rows = [
        (record_id, lane, NOON, payload, {"producer": "test"}, 1)
        for record_id, payload in enumerate(payloads, first_id)
    ]
    return spark.createDataFrame(rows, MESSAGES).coalesce(2)


def make_event_sink(spark, base_dir, target=None, **options):
    """Create a sink that writes to ``target``, defaulting to a new event table in ``base_dir``."""
    target = target or FolderTable(spark, f"{base_dir}/events").create(SECURITY_EVENTS)
    return Sink.with_stores_in(spark, str(base_dir), target, **options)


class FlakyTable(FolderTable):
    """A table whose first appends fail with the given errors."""

    def __init__(self, spark, path, *errors, schema=SECURITY_EVENTS):
        super().__init__(spark, str(path))
        if schema:
            self.create(schema)
        self.errors = list(errors)

    def send(self, rows, commit_id):
        if self.errors:
            raise self.errors.pop(0)
        return super().send(rows, commit_id)


def wait_until(condition, timeout_seconds=60):
    """Poll until another thread makes ``condition`` true, failing on timeout."""
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "It did not happen in time"
        time.sleep(0.05)
