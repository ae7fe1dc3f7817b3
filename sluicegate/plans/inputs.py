"""Helpers for reading job input tables and creating output tables and sinks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluicegate import schemas
from sluicegate.session import new_work_dir
from sluicegate.sinks.sink import Sink
from sluicegate.sinks.tables import FolderTable

# Explicit schemas avoid reading Parquet footers for schema inference in every job.
TABLE_SCHEMAS = {
    "messages": schemas.MESSAGES,
    "pulls": schemas.PULLS,
    "delivery_log": schemas.DELIVERY_LOG,
    "channels": schemas.CHANNELS,
    "stream_settings": schemas.STREAM_SETTINGS,
    "security_events": schemas.SECURITY_EVENTS,
    "dead_letters": schemas.DEAD_LETTERS,
    "receipts": schemas.RECEIPTS,
    "topic_records": schemas.TOPIC_RECORDS,
    "syslog_lines": schemas.SYSLOG_LINES,
    "scan_reports": schemas.SCAN_REPORTS,
}

EVENT_COLUMNS = schemas.SECURITY_EVENTS.names


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as ``<name>.parquet`` in ``data_dir``."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new subdirectory of the shared work directory."""
    return output_dir or new_work_dir(spark, "output")


def copy_table(df: DataFrame, path: str) -> FolderTable:
    """Copy ``df`` to a new table at ``path``, so a job can modify the copy instead of its input."""
    table = FolderTable(df.sparkSession, path).create(df.schema)
    table.append(df, "initial")
    return table


def create_sink(
    spark: SparkSession,
    base_dir: str,
    schema: StructType = schemas.SECURITY_EVENTS,
    *,
    keep: str | None = None,
    audit: bool = False,
    all_originals: bool = False,
) -> Sink:
    """Create a sink with its target table and supporting stores under ``base_dir``.

    ``keep`` is a DDL string of message columns to store in the target alongside the record fields.
    """
    passthrough_schema = StructType.fromDDL(keep) if keep else StructType()
    target = FolderTable(spark, f"{base_dir}/target").create(
        StructType([*passthrough_schema, *schema])
    )
    return Sink.with_stores_in(
        spark,
        base_dir,
        target,
        audit=audit,
        keep=tuple(passthrough_schema.names),
        all_originals=all_originals,
    )
