"""Ingest files from a drop folder and optionally archive them once processed."""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluicegate.filesystem import FileSystem
from sluicegate.operators.validation import validate
from sluicegate.outcomes import Route
from sluicegate.settings import DEFAULT_SETTINGS, IngestSettings, SettingsError
from sluicegate.sinks.sink import Sink
from sluicegate.sinks.tables import FolderTable
from sluicegate.sources.csv_files import csv_messages
from sluicegate.sources.direct import (
    FILES_ARROW_SCHEMA,
    FILES_DDL,
    stat_file,
    resolve_filesystem,
    iter_rows,
)
from sluicegate.sources.files import line_messages, whole_file_messages
from sluicegate.sources.folder_stream import (
    TRIGGER_BYTES,
    MAX_FILES_PER_TRIGGER,
    stream_files,
)
from sluicegate.sources.listing import SIZE_AGGREGATES, FileListing, resolve_root
from sluicegate.sources.records import WHOLE_FILE_BYTES
from sluicegate.sources.xml_files import xml_messages
from sluicegate.streaming.runner import parse_batch_number, start_foreach_batch

FILE_REGISTRY_DDL = f"{FILES_DDL}, trigger_no bigint"
JSON_FORMATS = ("json", "jsonl")
FORMATS = (*JSON_FORMATS, "csv", "xml")


def watch_drop_folder(
    spark: SparkSession,
    folder: str,
    sink: Sink,
    register: FolderTable,
    checkpoint: str,
    max_files: int = MAX_FILES_PER_TRIGGER,
    settings: IngestSettings = DEFAULT_SETTINGS,
    *,
    trigger_bytes: int = TRIGGER_BYTES,
    formats: Sequence[str] = JSON_FORMATS,
    record_tag: str = "event",
    archive: str | None = None,
    interval: str | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> StreamingQuery:
    """Start ingesting each new file exactly once, whatever its age, even if empty or hidden.

    The file extension selects one of ``formats``: ``json`` yields one message per file, ``jsonl``
    one per line, ``csv`` one per record and ``xml`` one per ``record_tag`` element. Files with
    other extensions are treated as incomplete uploads and ignored. Each trigger is limited to
    ``max_files`` and ``trigger_bytes``, though a single file may exceed the byte limit. A file is
    recorded in ``register``, with its ``trigger_no``, once its rows, dead letters and originals
    have all been written.

    If ``archive`` is set, each registered file is then moved to ``archive/<commit id>/`` under the
    same relative path, and its name can be reused. Nothing is deleted; archive retention is up to
    its owner. Restarting at any point causes no data loss or duplicates.
    """
    if not formats or set(formats) - set(FORMATS):
        raise SettingsError(f"formats must be some of {FORMATS}")
    root = resolve_root(spark, folder)
    schema = sink.record_schema()
    archive = archive and FileSystem(spark, archive).qualified(archive)
    if archive and (
        f"{archive}/".startswith(f"{root}/")
        or resolve_filesystem(archive)[0] != resolve_filesystem(root)[0]
    ):
        raise SettingsError(
            "The archive must lie outside the watched folder, on the same store"
        )
    register.create(FILE_REGISTRY_DDL).add_columns(FILE_REGISTRY_DDL)

    limits = {"max_bytes": settings.max_bytes, "whole_file_bytes": whole_file_bytes}
    readers = {
        "json": partial(whole_file_messages, max_bytes=settings.max_bytes),
        "jsonl": partial(line_messages, **limits),
        "csv": partial(csv_messages, columns=schema.names, **limits),
        "xml": partial(xml_messages, record_tag=record_tag, **limits),
    }

    def read_and_validate(listings: dict[str, FileListing]) -> DataFrame:
        dfs = (readers[extension](listing) for extension, listing in listings.items())
        messages_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), dfs
        )
        return validate(messages_df, schema, settings)

    def process_batch(batch_df: DataFrame, commit_id: str) -> None:
        trigger_no = F.lit(parse_batch_number(commit_id))
        if register.has_commit(commit_id):
            # Do not re-read the files of a registered batch, as some may already be archived.
            in_batch = (F.col("trigger_no") == trigger_no) & F.col("path").startswith(
                root
            )
            files = register.read().filter(in_batch).select(*FILES_ARROW_SCHEMA.names)
        else:
            files = batch_df.filter("_file is not null").select("_file.*")
            if not (listings := _group_by_extension(files)):
                return
            # Large files are split across tasks, which requires a separate query plan.
            if any(listing.largest > whole_file_bytes for listing in listings.values()):
                sink.deliver(read_and_validate(listings), commit_id, settings)
            else:
                sink.store(
                    batch_df.filter("_file is null").drop("_file"), commit_id, settings
                )
            register.append(
                files.withColumn("trigger_no", trigger_no).repartition(1), commit_id
            )
        if archive:
            _move(files, root, f"{archive}/{commit_id}")

    extensions = sorted(set(formats))
    new_files_df = stream_files(
        spark,
        folder,
        f"*.{{{','.join(extensions)}}}",
        max_files,
        trigger_bytes,
        ledger=f"{checkpoint}/ledger",
        is_drained=bool(archive),
        n_readers=len(extensions) + 1,
    )
    # Building the validation plan takes longer than running it on one trigger's files, so build it
    # once as part of the streaming query. Each micro-batch has a row per message and one per file.
    small_files_df = new_files_df.filter(F.col("size_bytes") <= whole_file_bytes)
    routed_df = sink.open(
        read_and_validate(
            {
                ext: FileListing(small_files_df.filter(_file_extension() == ext))
                for ext in extensions
            }
        )
    )
    file_metadata_df = new_files_df.select(
        F.struct(*FILES_ARROW_SCHEMA.names).alias("_file")
    )
    combined_df = routed_df.unionByName(file_metadata_df, allowMissingColumns=True)
    return start_foreach_batch(
        combined_df, process_batch, checkpoint, interval, skip_empty=False
    )


def _file_extension() -> Column:
    return F.substring_index("path", ".", -1)


def _group_by_extension(files: DataFrame) -> dict[str, FileListing]:
    extension = _file_extension()
    size_stats = sorted(
        files.groupBy(extension).agg(*map(F.expr, SIZE_AGGREGATES)).collect()
    )
    return {
        ext: FileListing(files.filter(extension == ext), *sizes)
        for ext, *sizes in size_stats
    }


def _move(files: DataFrame, root: str, new_root: str) -> None:
    """Move files from ``root`` to ``new_root``, skipping any that are missing or modified."""

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_info in iter_rows(batches):
            destination = new_root + file_info["path"].removeprefix(root)
            if stat_file(file_info["path"]) == file_info and not stat_file(destination):
                fs, target_path = resolve_filesystem(destination)
                fs.create_dir(target_path.rpartition("/")[0])
                fs.move(resolve_filesystem(file_info["path"])[1], target_path)
        yield from ()

    file_stats_df = files.withColumn("modified_at", F.unix_micros("modified_at"))
    file_stats_df.mapInArrow(move_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def summarize_file_outcomes(sink: Sink, register: FolderTable) -> DataFrame:
    """Return the latest ``trigger_no`` and message success/failure counts per registered path."""
    routes_df = register.read().select(
        "path", "trigger_no", F.lit(None).cast("string").alias("route")
    )
    if sink.dead_letters.exists():
        outcomes_df = sink.outcomes().select("path", "route")
        routes_df = routes_df.unionByName(outcomes_df, allowMissingColumns=True)
    return routes_df.groupBy("path").agg(
        F.max("trigger_no").alias("trigger_no"),
        F.count_if(F.col("route") == Route.SUCCESS).alias("n_success"),
        F.count_if(F.col("route") == Route.FAILURE).alias("n_failure"),
    )
