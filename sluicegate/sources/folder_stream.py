"""A streaming source for new files in a directory, rate-limited by both file count and bytes.

Spark's built-in file source skips empty and hidden files, and accepts only one of the two limits.

Each offset holds, under the key ``slice``, the path of a *manifest*: a small JSON file in the ledger
directory that lists the files of one micro-batch and links to the previous manifest. A manifest is
written when Spark first plans the batch and is immutable afterwards, so a replayed batch gets the
same files. On restart, the stream recovers the set of seen files by following the manifests back
from the checkpointed offset.
"""

import hashlib
import json
import math
import sys
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from sluicegate.filesystem import FileSystem
from sluicegate.session import shared_folder
from sluicegate.settings import SettingsError
from sluicegate.sources.direct import (
    FILES_ARROW_SCHEMA,
    FILES_DDL,
    stat_file,
    walk_files,
    to_record_batches,
    resolve_filesystem,
    compile_glob,
)
from sluicegate.sources.listing import (
    MIN_TASK_BYTES,
    OPENING_BYTES,
    TASK_BYTES,
    resolve_root,
)

SOURCE_NAME = "sluicegate_folder"
MAX_FILES_PER_TRIGGER = 10_000
# Enough for 100 messages of the maximum size, 1 MB.
TRIGGER_BYTES = 100 * 1024**2
# Every Nth manifest also stores a snapshot of all seen files, so recovery can stop there.
SLICES_PER_SUMMARY = 100

# Pickle this module by value so that the source's process does not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class WatchConfig:
    """The directory to watch and the micro-batch limits; see :func:`stream_files`."""

    folder: str
    ledger: str
    pattern: str | None = None
    max_files: int = MAX_FILES_PER_TRIGGER
    max_bytes: int = TRIGGER_BYTES
    is_drained: bool = False
    cores: int = 1
    n_readers: int = 1


def stream_files(
    spark: SparkSession,
    folder: str,
    pattern: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
    max_bytes: int = TRIGGER_BYTES,
    *,
    ledger: str | None = None,
    is_drained: bool = False,
    n_readers: int = 1,
) -> DataFrame:
    """Stream each new file's ``path``, ``modified_at`` and ``size_bytes``, even if hidden or old.

    Each trigger is limited to ``max_files`` and ``max_bytes``, though a single file may exceed the
    byte limit. Files must be fully written by the time their name matches the glob ``pattern``.

    Each path is emitted once. Set ``is_drained`` if processed files are removed and their names may
    be reused: files are then identified by modification time and size as well, and are evicted from
    the seen set once removed. As in Spark's built-in file source, a single process discovers new
    files; it keeps a digest of every file in the seen set in memory.

    ``ledger`` is the manifest directory and must be retained as long as the checkpoint. It defaults
    to a new directory under the shared folder. Spark's ``availableNow`` trigger runs only one
    micro-batch of this source; to process the whole backlog, use
    :func:`sluicegate.streaming.runner.start_foreach_batch`, as every ingest does.

    If ``n_readers`` branches of one query share the files, each gets fewer tasks for a small batch.
    """
    if min(max_files, max_bytes) < 1:
        raise SettingsError("A trigger must be allowed at least one file and one byte")
    ledger = ledger or f"{shared_folder(spark)}/ledger-{uuid.uuid4().hex}"
    FileSystem(spark, ledger).make_folder(ledger)
    paths = resolve_root(spark, folder), resolve_root(spark, ledger)
    cores = spark.sparkContext.defaultParallelism
    config = WatchConfig(
        *paths, pattern, max_files, max_bytes, is_drained, cores, n_readers
    )
    spark.dataSource.register(FolderSource)
    return (
        spark.readStream.format(SOURCE_NAME)
        .option("watch", json.dumps(asdict(config)))
        .load()
    )


def has_folder_source(stream: DataFrame) -> bool:
    """Return whether any of the stream's sources was created by :func:`stream_files`."""
    return (
        SOURCE_NAME
        in stream._jdf.queryExecution().analyzed().collectLeaves().toString()
    )


class FolderSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return FILES_DDL

    def streamReader(self, schema: StructType) -> "FolderReader":
        return FolderReader(WatchConfig(**json.loads(self.options["watch"])))


class FolderReader(DataSourceStreamReader):
    """Groups new files into micro-batches, reusing one directory scan until it is exhausted."""

    def __init__(self, config: WatchConfig):
        self._watch = config
        self._offered: str | None = None
        # The latest manifest, its distance from the last snapshot, and all files seen up to it.
        self._last: str | None = None
        self._depth = 0
        self._taken: set[str] = set()
        self._walk: Iterator[dict] | None = None
        self._next: dict | None = None

    def initialOffset(self) -> dict:
        return {"slice": None}

    def latestOffset(self) -> dict:
        """Return a new offset if there may be new files and the previous offset has been planned.

        Spark does not pass in its current offset, so the first batch of a run may be empty.
        """
        if self._offered is None or (
            self._offered == self._last and self._peek(may_restart=True)
        ):
            self._offered = f"{self._watch.ledger}/{uuid.uuid4().hex}.json"
        return {"slice": self._offered}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if not stat_file(end["slice"]):
            self._cut(start["slice"], end["slice"])
        files = sorted(
            _load_json(end["slice"])["files"], key=lambda file: -file["size_bytes"]
        )
        cost = sum(file["size_bytes"] + OPENING_BYTES for file in files)
        max_useful_tasks = cost // (MIN_TASK_BYTES * self._watch.n_readers)
        n_tasks = max(
            1, math.ceil(cost / TASK_BYTES), min(self._watch.cores, max_useful_tasks)
        )
        return [InputPartition(files[task::n_tasks]) for task in range(n_tasks)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return to_record_batches(partition.value, FILES_ARROW_SCHEMA)

    def _identity(self, file: dict) -> str:
        dedup_key = (
            [file[name] for name in FILES_ARROW_SCHEMA.names]
            if self._watch.is_drained
            else file["path"]
        )
        return hashlib.blake2b(
            json.dumps(dedup_key).encode(), digest_size=16
        ).hexdigest()

    def _new_files(self) -> Iterator[dict]:
        root = {"path": self._watch.folder, "is_folder": True}
        existing_ids = set()
        for file in walk_files([root], compile_glob(self._watch.pattern)):
            file_id = self._identity(file)
            if self._watch.is_drained:
                existing_ids.add(file_id)
            if file_id not in self._taken:
                yield file
        if self._watch.is_drained:
            self._taken &= existing_ids

    def _peek(self, may_restart: bool) -> dict | None:
        """Return the next new file without consuming it, rescanning if needed and ``may_restart``."""
        self._next = self._next or (self._walk and next(self._walk, None))
        if not self._next and may_restart:
            self._walk = self._new_files()
            self._next = next(self._walk, None)
        return self._next

    def _cut(self, after: str | None, name: str) -> None:
        if after != self._last:
            self._go_to(after)
        self._depth = (self._depth + 1) % SLICES_PER_SUMMARY
        history = {"after": after} if self._depth else {"taken": list(self._taken)}
        files, remaining_bytes = [], self._watch.max_bytes
        while len(files) < self._watch.max_files and (
            file := self._peek(may_restart=not files)
        ):
            if files and file["size_bytes"] > remaining_bytes:
                break
            files.append(file)
            remaining_bytes -= file["size_bytes"]
            self._taken.add(self._identity(file))
            self._next = None
        _save_json(name, history | {"depth": self._depth, "files": files})
        self._last = name

    def _go_to(self, name: str) -> None:
        """Restore the set of seen files as of a manifest from a previous run."""
        self._taken, self._depth, self._walk, self._next = (
            set(),
            _load_json(name)["depth"],
            None,
            None,
        )
        while name:
            manifest = _load_json(name)
            self._taken.update(
                map(self._identity, manifest["files"]), manifest.get("taken", ())
            )
            name = manifest.get("after")


def _load_json(name: str) -> dict:
    filesystem, fs_path = resolve_filesystem(name)
    with filesystem.open_input_stream(fs_path) as stream:
        return json.loads(stream.read())


def _save_json(name: str, content: dict) -> None:
    filesystem, fs_path = resolve_filesystem(name)
    with filesystem.open_output_stream(f"{fs_path}.draft") as stream:
        stream.write(json.dumps(content).encode())
    filesystem.move(f"{fs_path}.draft", fs_path)
