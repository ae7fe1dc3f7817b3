"""Read directories of files as messages, one per file or one per line.

Files are identified by ``path``, so files with the same name or content remain distinct. Every
message carries its source byte range as ``path``, ``byte_offset`` and ``source_bytes`` (the length).
"""

from collections.abc import Iterator
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicegate.settings import DEFAULT_SETTINGS
from sluicegate.sources import folder_stream
from sluicegate.sources.direct import (
    FILES_ARROW_SCHEMA,
    FILES_DDL,
    chunks_of,
    to_record_batches,
    iter_rows,
)
from sluicegate.sources.envelope import as_messages
from sluicegate.sources.listing import FileListing, list_files
from sluicegate.sources.records import WHOLE_FILE_BYTES, read_records

RecordUnit = Literal["file", "line"]

# By default, a file stream ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "100000d"
MAX_BYTES_PER_TRIGGER = 256 * 1024**2


def file_messages(
    df: DataFrame, *extra_cols: str | Column, position: str | None = None
) -> DataFrame:
    """Build messages from whole files, or from records keyed by path and the ``position`` column.

    ``stream_id`` is the parent directory for a whole file, and the file path for a record.
    """
    key_cols = ["path", position] if position else ["path"]
    return as_messages(
        df,
        *key_cols,
        "modified_at",
        "byte_offset",
        "source_bytes",
        *extra_cols,
        record_id=F.concat_ws(":", *key_cols),
        stream_id=(
            F.col("path") if position else F.regexp_replace("path", r"/[^/]*\z", "")
        ),
        arrived_at=F.col("modified_at"),
        content=F.col("content"),
    )


def whole_file_messages(listing: FileListing, max_bytes: int) -> DataFrame:
    """Read one message per file. Files over ``max_bytes`` are not opened and get null content."""

    def with_content(file: dict) -> dict:
        size = file["size_bytes"]
        content = (
            b"".join(chunks_of(file["path"], 0, size)) if size <= max_bytes else None
        )
        return file | {"content": content}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = FILES_ARROW_SCHEMA.append(pa.field("content", pa.binary()))
        return to_record_batches(
            map(with_content, iter_rows(batches)), schema, weighed_by="size_bytes"
        )

    files = listing.whole_files().mapInArrow(
        read_partition, f"{FILES_DDL}, content binary"
    )
    with_offsets = files.selectExpr(
        "*", "0L as byte_offset", "size_bytes as source_bytes"
    )
    return file_messages(with_offsets, "size_bytes")


def line_messages(
    listing: FileListing, max_bytes: int, whole_file_bytes: int
) -> DataFrame:
    """Read one message per non-empty line, with its ``line_no``."""
    lines = read_records(
        listing, False, max(max_bytes, whole_file_bytes), whole_file_bytes
    )
    size = F.col("source_bytes").alias("size_bytes")
    return file_messages(
        lines.withColumnRenamed("number", "line_no"), size, position="line_no"
    )


def _read_messages(
    listing: FileListing, unit: RecordUnit, max_bytes: int, whole_file_bytes: int
) -> DataFrame:
    if unit == "file":
        return whole_file_messages(listing, max_bytes)
    return line_messages(listing, max_bytes, whole_file_bytes)


def read_messages(
    spark: SparkSession,
    folder: str,
    unit: RecordUnit = "file",
    pattern: str | None = None,
    max_bytes: int = DEFAULT_SETTINGS.max_bytes,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the files under ``folder`` whose names match the glob ``pattern`` as messages.

    With ``unit="file"``, hidden and empty files are included: an empty file becomes an empty
    message. A file over ``max_bytes`` is not read but keeps its path and size, so validation can
    reject it. With ``unit="line"``, files may be of any size. Those over ``whole_file_bytes`` are
    read in blocks, and a line that exceeds both limits keeps only its location. The sink copies
    unread content to the raw payload store.
    """
    return _read_messages(
        list_files(spark, folder, pattern), unit, max_bytes, whole_file_bytes
    )


def stream_messages(
    spark: SparkSession,
    folder: str,
    max_files: int = folder_stream.MAX_FILES_PER_TRIGGER,
    unit: RecordUnit = "file",
    pattern: str | None = None,
    max_bytes: int = DEFAULT_SETTINGS.max_bytes,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    *,
    trigger_bytes: int = folder_stream.TRIGGER_BYTES,
    ledger: str | None = None,
) -> DataFrame:
    """Stream the same messages as :func:`read_messages` as new files arrive.

    Each trigger is limited to ``max_files`` and ``trigger_bytes``. See
    :func:`sluicegate.sources.folder_stream.stream_files` for these limits and for ``ledger``. Each
    file is read in chunks by a single task; use
    :func:`sluicegate.streaming.drop_folder.watch_drop_folder` to split large files across tasks.
    """
    limits = (max_files, trigger_bytes)
    files = folder_stream.stream_files(spark, folder, pattern, *limits, ledger=ledger)
    return _read_messages(FileListing(files), unit, max_bytes, whole_file_bytes)


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files: int | None = None,
    trigger_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream Parquet files, limiting each trigger to ``max_files`` if set, else ``trigger_bytes``."""
    reader = spark.readStream.options(
        maxFileAge=UNLIMITED_FILE_AGE, recursiveFileLookup=True
    )
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files).load(
            folder, "parquet", schema
        )
    return reader.option("maxBytesPerTrigger", trigger_bytes).load(
        folder, "parquet", schema
    )
