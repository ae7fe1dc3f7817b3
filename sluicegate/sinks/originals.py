"""Chunked storage for the original bytes of failed files and records of any size.

A dead letter is a single row, so it cannot hold a very large record, and for CSV or XML it holds
the converted JSON. This store preserves the source bytes and can restore them after the source
file is deleted.
"""

import hashlib
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sluicegate.filesystem import FileSystem
from sluicegate.outcomes import Route
from sluicegate.receipts import PullMetrics
from sluicegate.session import materialize, shuffle_partition_count
from sluicegate.sinks.tables import FolderTable
from sluicegate.sources.direct import (
    chunks_of,
    to_record_batches,
    resolve_filesystem,
    iter_rows,
)
from sluicegate.sources.listing import estimate_read_tasks

PIECE_BYTES = 1024**2
# Column holding the number of bytes a message occupies in its source file.
SOURCE_BYTES = "source_bytes"

RESTORED = "restored"
MISSING_CHUNK = "missing_piece"
ALTERED_CHUNK = "altered_piece"

_ORIGIN_FIELDS = {
    "letter_id": pa.string(),
    "record_id": pa.string(),
    "modified_at": pa.timestamp("us", "UTC"),
    "path": pa.string(),
    "byte_offset": pa.int64(),
    "size_bytes": pa.int64(),
    "reason": pa.string(),
}
_DEAD_LETTER_FIELDS = _ORIGIN_FIELDS | {"sha256": pa.string(), "n_pieces": pa.int64()}
_CHUNK_COLUMNS = ("letter_id", "piece_no", "content")
_ROW_SCHEMA = pa.schema(
    _DEAD_LETTER_FIELDS
    | {"piece_no": pa.int64(), "content": pa.binary(), "part": pa.string()}
)
_REPORT_SCHEMA = pa.schema(
    dict.fromkeys(("letter_id", "status", "restored_path"), pa.string())
)

# Pickle the helpers below by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class OriginalStore:
    """A table with one metadata row (origin and checksum) per dead letter and one row per chunk.

    Both are written in a single commit. The store archives messages that have no content because
    they were oversized; with ``keeps_all``, it archives every failure that came from a file.
    """

    def __init__(self, spark: SparkSession, path: str, keeps_all: bool = False):
        self.table = FolderTable(spark, path)
        self.keeps_all = keeps_all

    def has_use_for(self, routed: DataFrame, tally: PullMetrics) -> bool:
        """Return whether these messages may include any for :meth:`keep` to archive."""
        has_candidates = tally.n_without_content or (
            self.keeps_all and Route.FAILURE in tally.routes
        )
        return bool(has_candidates) and SOURCE_BYTES in routed.columns

    def keep(
        self, routed: DataFrame, commit_id: str, tally: PullMetrics | None = None
    ) -> None:
        """Archive the source bytes of routed messages, buffering only a few chunks at a time.

        If given, the metrics in ``tally`` limit the task count to suit the volume being copied.
        """
        route = F.col("route")
        is_missing_content = (route != Route.SUCCESS) & F.col("content").isNull()
        should_archive = is_missing_content | (
            (route == Route.FAILURE) & F.lit(self.keeps_all)
        )
        source_key = F.concat_ws(":", F.lit(commit_id), "byte_offset", "path")
        dead_letters = (
            routed.filter(should_archive & F.col(SOURCE_BYTES).isNotNull())
            # Elements split from the same array share a byte range, so copy it only once.
            .groupBy("record_id", "modified_at", "path", "byte_offset", SOURCE_BYTES)
            .agg(F.min("reason").alias("reason"))
            .withColumns(
                {
                    "letter_id": F.sha2(source_key, 256),
                    "size_bytes": F.col(SOURCE_BYTES),
                }
            )
            .select(*_ORIGIN_FIELDS)
            .repartition(self._tasks_for(routed.sparkSession, tally), "letter_id")
        )
        rows = dead_letters.mapInArrow(
            partial(_copy, piece_bytes=PIECE_BYTES), from_arrow_schema(_ROW_SCHEMA)
        )
        self._created().append(rows, commit_id)

    def letters(self) -> DataFrame:
        """Return dead-letter metadata: id, origin, ``reason``, size, checksum and chunk count."""
        return (
            self._created()
            .read()
            .filter("part = 'letter'")
            .select(*_DEAD_LETTER_FIELDS)
        )

    def pieces(self) -> DataFrame:
        """Return each chunk's ``letter_id``, zero-based ``piece_no`` and ``content``."""
        return self._created().read().filter("part = 'piece'").select(*_CHUNK_COLUMNS)

    def contents(self, max_bytes: int) -> DataFrame:
        """Return intact dead letters of up to ``max_bytes``, with their reassembled ``content``."""
        dead_letters = self.letters().filter(F.col("size_bytes") <= max_bytes)
        sorted_chunks = F.sort_array(F.collect_list(F.struct("piece_no", "content")))[
            "content"
        ]
        content = F.array_join(sorted_chunks.cast("array<string>"), "").cast("binary")
        chunks = self.pieces().join(dead_letters, "letter_id")
        reassembled = chunks.groupBy(*_DEAD_LETTER_FIELDS).agg(content.alias("content"))
        return reassembled.filter(F.sha2("content", 256) == F.col("sha256"))

    def restore(self, folder: str, dead_letters: DataFrame | None = None) -> DataFrame:
        """Restore all dead letters, or a subset of :meth:`letters`, as files in ``folder``.

        Each file is named after its ``letter_id`` plus the source file's extension, and appears
        only once all its chunks are written and the checksum matches. Returns the dead letters with
        ``restored_path`` and ``status``: ``restored``, or ``missing_piece`` or ``altered_piece`` if
        no file was produced. A dead letter's chunks are streamed through a single task, which never
        holds them all in memory.
        """
        fs = FileSystem(self.table.spark, folder)
        fs.make_folder(folder)
        chunks = self.pieces()
        if dead_letters is None:
            dead_letters = self.letters()
        else:
            chunks = chunks.join(
                dead_letters.select("letter_id"), "letter_id", "left_semi"
            )
        extension = F.regexp_extract("path", r"\.[A-Za-z0-9]{1,16}\z", 0)
        target_path = F.concat(
            F.lit(f"{fs.qualified(folder)}/"), "letter_id", extension
        ).alias("target")
        rows = chunks.unionByName(
            dead_letters.select("letter_id", "sha256", "n_pieces", target_path),
            allowMissingColumns=True,
        )
        ordered = rows.repartition("letter_id").sortWithinPartitions(
            "letter_id", "piece_no"
        )
        report = materialize(
            ordered.mapInArrow(_restore_files, from_arrow_schema(_REPORT_SCHEMA)),
            "restored",
        )
        return dead_letters.join(report, "letter_id", "right")

    def _tasks_for(self, spark: SparkSession, tally: PullMetrics | None) -> int:
        if not tally:
            return shuffle_partition_count(spark)
        volumes = [
            volume for route, volume in tally.routes.items() if route != Route.SUCCESS
        ]
        n_records = sum(v.n_records for v in volumes)
        n_bytes = sum(v.n_bytes for v in volumes)
        return min(
            estimate_read_tasks(spark, n_records, n_bytes),
            shuffle_partition_count(spark),
        )

    def _created(self) -> FolderTable:
        return self.table.create(from_arrow_schema(_ROW_SCHEMA), ["part"])


def _copy(
    batches: Iterator[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    def iter_archive_rows(dead_letter: dict) -> Iterator[dict]:
        digest = hashlib.sha256()
        size = dead_letter["size_bytes"]
        chunks = chunks_of(
            dead_letter["path"], dead_letter["byte_offset"], size, piece_bytes
        )
        for chunk_index, content in enumerate(chunks if size else [b""]):
            digest.update(content)
            chunk_row = dict(
                zip(_CHUNK_COLUMNS, (dead_letter["letter_id"], chunk_index, content))
            )
            yield chunk_row | {"part": "piece", "size_bytes": len(content)}
        yield dead_letter | {
            "part": "letter",
            "sha256": digest.hexdigest(),
            "n_pieces": chunk_index + 1,
        }

    rows = (
        row
        for dead_letter in iter_rows(batches)
        for row in iter_archive_rows(dead_letter)
    )
    return to_record_batches(rows, _ROW_SCHEMA, weighed_by="size_bytes")


def _restore_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write one file per dead letter. Expects its metadata row first, then its chunks in order."""
    groups = groupby(iter_rows(batches), key=itemgetter("letter_id"))
    reports = (
        {"letter_id": letter_id} | _write(next(rows), rows)
        for letter_id, rows in groups
    )
    return to_record_batches(reports, _REPORT_SCHEMA)


def _write(dead_letter: dict, chunks: Iterable[dict]) -> dict:
    if dead_letter["target"] is None:
        return {"status": MISSING_CHUNK}
    fs, target_path = resolve_filesystem(dead_letter["target"])
    temp_path = f"{target_path}.{uuid.uuid4().hex}._COPYING_"
    digest, n_contiguous = hashlib.sha256(), 0
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            n_contiguous += chunk["piece_no"] == n_contiguous
            digest.update(chunk["content"] or b"")
            stream.write(chunk["content"] or b"")
    is_complete = n_contiguous >= dead_letter["n_pieces"]
    if is_complete and digest.hexdigest() == dead_letter["sha256"]:
        fs.move(temp_path, target_path)
        return {"status": RESTORED, "restored_path": dead_letter["target"]}
    fs.delete_file(temp_path)
    return {"status": ALTERED_CHUNK if is_complete else MISSING_CHUNK}
