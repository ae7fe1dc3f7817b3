"""List and read files on executors with pyarrow, where Spark's built-in readers fall short.

The built-in readers skip empty files and names that start with ``_`` or ``.``, list directories on
the driver, and do not expose a record's byte offset.
"""

import fnmatch
import math
import os
import re
import sys
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

CHUNK_BYTES = 4 * 1024**2

FILES_DDL = "path string, modified_at timestamp, size_bytes bigint"
FILES_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
    }
)

_BATCH_ROWS = 2000
# Opening a directory takes about as long as visiting this many entries.
_DIR_LISTING_COST = 100
# Marker, checksum and temporary files left by Hadoop writers. These are never data.
_METADATA_FILE_PATTERN = r"_SUCCESS|_temporary|\..*\.crc|.*\._COPYING_"
_filesystem_cache: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped, Spark-style URI to a pyarrow file system and a path within it."""
    scheme, authority, rest = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    if (scheme, authority) not in _filesystem_cache:
        uri = f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}/"
        _filesystem_cache[scheme, authority] = fs.FileSystem.from_uri(uri)
    filesystem, root = _filesystem_cache[scheme, authority]
    return filesystem, root.rstrip("/") + rest


def chunks_of(
    path: str, start: int, length: int, chunk_bytes: int | None = None
) -> Iterator[bytes]:
    """Yield a byte range of a file in chunks. Raise ``OSError`` if the file was truncated."""
    if not length:
        return
    filesystem, fs_path = resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        end = start + length
        while start < end:
            chunk = file.read_at(min(chunk_bytes or CHUNK_BYTES, end - start), start)
            if not chunk:
                raise OSError(f"{path} has been cut short since it was listed")
            start += len(chunk)
            yield chunk


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, weighed_by: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches with a bounded row count.

    A batch is also flushed once its size column, ``weighed_by``, sums to ``CHUNK_BYTES`` or more.
    """
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += row.get(weighed_by) or 0
        if len(batch) == _BATCH_ROWS or batch_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def compile_glob(glob: str | None) -> re.Pattern:
    """Compile a file name glob to a regex, expanding ``{a,b}`` groups. None matches every name."""

    def to_regexes(text: str) -> list[str]:
        group = re.search(r"\{([^{}]*)\}", text)
        if not group:
            return [fnmatch.translate(text.replace("[^", "[!"))]
        prefix = text[: group.start()]
        suffix = text[group.end() :]
        return [
            regex
            for alt in group[1].split(",")
            for regex in to_regexes(prefix + alt + suffix)
        ]

    return re.compile("|".join(to_regexes(glob or "*")))


def _entry(path: str, info: fs.FileInfo) -> dict:
    if not info.is_file:
        return {"path": path, "is_folder": info.type == fs.FileType.Directory}
    return {"path": path, "modified_at": info.mtime_ns // 1000, "size_bytes": info.size}


def stat_file(path: str) -> dict | None:
    """Return a file's ``path``, ``size_bytes`` and ``modified_at``, or None if it does not exist.

    ``modified_at`` is in microseconds.
    """
    filesystem, fs_path = resolve_filesystem(path)
    info = filesystem.get_file_info(fs_path)
    return _entry(path, info) if info.is_file else None


def _iter_children(folder: str, name_regex: re.Pattern) -> Iterator[dict]:
    """Yield the subdirectories and matching files of a directory.

    A file path is treated as a directory that contains only that file. Mounted file systems are
    listed lazily and without sizes, so a large directory is never loaded into memory and the stat
    calls can be deferred to other tasks.
    """

    def is_included(name: str, is_folder: bool) -> bool:
        return bool(is_folder or name_regex.match(name)) and not re.fullmatch(
            _METADATA_FILE_PATTERN, name
        )

    filesystem, fs_path = resolve_filesystem(folder)
    root_info = filesystem.get_file_info(fs_path)
    prefix = f"{folder.rstrip('/')}/"
    if root_info.is_file:
        yield from (
            [_entry(folder, root_info)]
            if is_included(root_info.base_name, False)
            else []
        )
    elif isinstance(filesystem, fs.LocalFileSystem):
        with suppress(FileNotFoundError), os.scandir(fs_path) as children:
            for child in children:
                if is_included(child.name, child.is_dir()):
                    yield {"path": prefix + child.name, "is_folder": child.is_dir()}
    else:
        for info in filesystem.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        ):
            if is_included(info.base_name, info.type == fs.FileType.Directory):
                yield _entry(prefix + info.base_name, info)


def walk_files(
    entries: Iterable[dict], name_regex: re.Pattern, budget: float = math.inf
) -> Iterator[dict]:
    """Yield the files at or below ``entries`` that match ``name_regex``, breadth first.

    All of ``entries`` are visited. After ``budget`` further entries, those still unvisited are
    yielded without ``size_bytes``, so that another call can resume from them.
    """
    pending_dirs: deque[dict] = deque()

    def visit(entry: dict) -> Iterator[dict]:
        nonlocal budget
        if not entry.get("is_folder"):
            yield from filter(None, [stat_file(entry["path"])])
            return
        budget -= _DIR_LISTING_COST
        for child in _iter_children(entry["path"], name_regex):
            budget -= 1
            if "size_bytes" in child or budget <= 0:
                yield child
            elif child["is_folder"]:
                pending_dirs.append(child)
            else:
                yield from visit(child)

    for entry in entries:
        yield from visit(entry)
    while pending_dirs:
        yield from (
            visit(pending_dirs.popleft()) if budget > 0 else [pending_dirs.popleft()]
        )
