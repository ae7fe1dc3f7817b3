"""Read XML exports as JSON messages.

Spark's XML reader returns partial results for malformed files and needs child element names up
front. Here a malformed file must produce no records and unknown child elements must be preserved,
so each file is parsed with the standard library's expat parser, parallelized across files.
"""

import codecs
import math
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from xml.parsers import expat

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sluicegate.functions.json_text import to_json_text
from sluicegate.outcomes import Reason
from sluicegate.settings import DEFAULT_SETTINGS
from sluicegate.sources.direct import (
    FILES_ARROW_SCHEMA,
    chunks_of,
    to_record_batches,
    iter_rows,
)
from sluicegate.sources.files import file_messages
from sluicegate.sources.listing import FileListing, list_files
from sluicegate.sources.records import WHOLE_FILE_BYTES

Record = dict[str, str | None]
# (record, start byte offset, exclusive end offset). The record is None if its text is too long.
ParsedElement = tuple[Record | None, int, int]

RECORD_DEPTH = 2

_DECLARED_ENCODING = rb"""<\?xml[^>]*?\sencoding\s*=\s*["']([A-Za-z][\w.-]*)["']"""
_XML_PARSE_ERRORS = (expat.ExpatError, LookupError, ValueError)
_RECORD_FIELDS = dict.fromkeys(
    ("record_no", "byte_offset", "source_bytes"), pa.int64()
) | {
    "record": pa.map_(pa.string(), pa.string()),
    "content": pa.binary(),
}
_OUTPUT_SCHEMA = pa.schema([*FILES_ARROW_SCHEMA, *pa.schema(_RECORD_FIELDS)])

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _parse_chunks(
    chunks: Iterable[bytes | str], record_tag: str, max_chars: float
) -> Iterator[ParsedElement]:
    """Parse chunks incrementally and yield each completed record element.

    Raises one of ``_XML_PARSE_ERRORS`` on reaching malformed input. Expat only reports start
    offsets, so an element's end offset is taken from the start of the next parser event.
    """
    completed: list[ParsedElement] = []
    pending: list[tuple[Record | None, int]] = []
    record: Record = {}
    field_lengths: dict[str, int] = {}
    tag_stack: list[str] = []
    text_parts: list[str] = []
    start_offset = 0

    def flush_pending(*_: object) -> None:
        if pending:
            completed.append((*pending.pop(), parser.CurrentByteIndex))

    def on_start_element(name: str, _attributes: dict[str, str]) -> None:
        nonlocal start_offset
        flush_pending()
        tag_stack.append(name)
        if len(tag_stack) == RECORD_DEPTH:
            start_offset = parser.CurrentByteIndex
            record.clear()
            field_lengths.clear()
        elif len(tag_stack) == RECORD_DEPTH + 1:
            text_parts.clear()
            field_lengths[name] = 0

    def on_character_data(data: str) -> None:
        flush_pending()
        if len(tag_stack) > RECORD_DEPTH and tag_stack[1] == record_tag:
            field_lengths[tag_stack[RECORD_DEPTH]] += len(data)
            if field_lengths[tag_stack[RECORD_DEPTH]] <= max_chars:
                text_parts.append(data)

    def on_end_element(name: str) -> None:
        flush_pending()
        if len(tag_stack) == RECORD_DEPTH + 1 and tag_stack[1] == record_tag:
            record[name] = "".join(text_parts) or None
        elif tag_stack[1:] == [record_tag]:
            pending.append(
                (
                    record.copy() if sum(field_lengths.values()) <= max_chars else None,
                    start_offset,
                )
            )
        tag_stack.pop()

    parser = expat.ParserCreate()
    parser.StartElementHandler = on_start_element
    parser.EndElementHandler = on_end_element
    parser.CharacterDataHandler = on_character_data
    parser.DefaultHandlerExpand = flush_pending
    for chunk in chunks:
        parser.Parse(chunk, False)
        yield from completed
        completed.clear()
    parser.Parse(b"", True)
    yield from completed


def _iter_elements(
    read_chunks: Callable[[], Iterable[bytes]],
    record_tag: str,
    max_chars: float = math.inf,
) -> Iterator[ParsedElement]:
    """Yield the record elements of a chunked document, honoring its declared encoding."""
    chunks = iter(read_chunks())
    first_chunk = next(chunks, b"")
    encoding_match = re.match(_DECLARED_ENCODING, first_chunk)
    if not encoding_match or encoding_match[1].lower().startswith(b"utf-"):
        yield from _parse_chunks(chain([first_chunk], chunks), record_tag, max_chars)
        return
    # Expat may not support this encoding, so pass it decoded text. It then reports UTF-8 offsets.
    encoding = encoding_match[1].decode()
    # Raises LookupError for unknown encodings and non-text codecs.
    b" ".decode(encoding, "ignore")
    text_chunks = codecs.iterdecode(chain([first_chunk], chunks), encoding)
    to_file_offset = _make_offset_mapper(
        codecs.iterdecode(read_chunks(), encoding), encoding
    )
    for record, start, end in _parse_chunks(text_chunks, record_tag, max_chars):
        yield record, to_file_offset(start), to_file_offset(end)


def _make_offset_mapper(
    text_chunks: Iterator[str], encoding: str
) -> Callable[[int], int]:
    """Return a function that maps UTF-8 byte offsets to byte offsets in ``encoding``.

    The function must be called with offsets in ascending order.
    """
    encoder = codecs.getincrementalencoder(encoding)("replace")
    buffer, utf8_offset, source_offset = memoryview(b""), 0, 0

    def map_offset(offset: int) -> int:
        nonlocal buffer, utf8_offset, source_offset
        while utf8_offset < offset:
            buffer = buffer or memoryview(next(text_chunks).encode())
            consumed, buffer = (
                buffer[: offset - utf8_offset],
                buffer[offset - utf8_offset :],
            )
            utf8_offset += len(consumed)
            source_offset += len(encoder.encode(str(consumed, "utf-8")))
        return source_offset

    return map_offset


def parse_xml_records(document: bytes, record_tag: str) -> list[Record] | None:
    """Parse each ``record_tag`` element under the root into a dict of child name to text.

    Returns ``None`` if the document is malformed.
    """
    try:
        return [
            record for record, _, _ in _iter_elements(lambda: [document], record_tag)
        ]
    except _XML_PARSE_ERRORS:
        return None


def from_xml_documents(documents_df: DataFrame, record_tag: str) -> DataFrame:
    """Explode documents into one row per record, with a 1-based ``record_no`` and JSON ``content``.

    Child elements become JSON keys. Empty elements are null, the last value is kept for duplicate
    names, and attributes are ignored. A malformed document yields a single row with ``reason`` set
    to ``bad_xml``.
    """

    @F.pandas_udf("array<map<string,string>>")
    def parse_xml_udf(contents: pd.Series) -> pd.Series:
        return contents.map(
            lambda content: parse_xml_records(content or b"", record_tag)
        )

    is_malformed = F.col("_broken")
    # Nondeterministic, so the optimizer does not copy the UDF into a filter and parse twice.
    records = parse_xml_udf.asNondeterministic()(F.col("content").cast("binary"))
    return (
        documents_df.withColumn("_records", records)
        .withColumn("_broken", F.col("_records").isNull())
        .withColumn("content", F.when(is_malformed, F.col("content").cast("binary")))
        .select("*", F.posexplode_outer("_records").alias("_index", "_record"))
        .filter(is_malformed | F.col("_index").isNotNull())
        .withColumns(
            {
                "record_no": F.col("_index").cast("long") + 1,
                "content": F.coalesce(
                    to_json_text(F.col("_record")).cast("binary"), "content"
                ),
                "reason": F.when(is_malformed, Reason.BAD_XML),
            }
        )
        .drop("_records", "_broken", "_index", "_record")
    )


def _iter_file_rows(
    file_info: dict, record_tag: str, max_chars: int, whole_file_bytes: int
) -> Iterator[dict]:
    """Yield one row per record, or a single row if the file is malformed.

    Well-formedness is only known at the end of the file, so large files need a separate validation
    pass before any records are yielded.
    """
    size = file_info["size_bytes"]
    read_chunks = partial(chunks_of, file_info["path"], 0, size)
    elements = _iter_elements(read_chunks, record_tag, max_chars)
    try:
        if size <= whole_file_bytes:
            elements = list(elements)
        else:
            list(_iter_elements(read_chunks, record_tag=""))
    except _XML_PARSE_ERRORS:
        content = b"".join(read_chunks()) if size <= whole_file_bytes else None
        yield file_info | {"byte_offset": 0, "source_bytes": size, "content": content}
        return
    for record_no, (record, start, end) in enumerate(elements, 1):
        yield file_info | dict(
            zip(_RECORD_FIELDS, (record_no, start, end - start, record))
        )


def xml_messages(
    listing: FileListing, record_tag: str, max_bytes: int, whole_file_bytes: int
) -> DataFrame:
    """Read messages from the files in ``listing``. See :func:`read_xml_messages`."""
    limits = (max(max_bytes, whole_file_bytes), whole_file_bytes)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for file_info in iter_rows(batches)
            for row in _iter_file_rows(file_info, record_tag, *limits)
        )
        return to_record_batches(rows, _OUTPUT_SCHEMA, weighed_by="source_bytes")

    records_df = listing.whole_files().mapInArrow(
        read_partition, from_arrow_schema(_OUTPUT_SCHEMA)
    )
    content = F.coalesce(to_json_text(F.col("record")).cast("binary"), "content")
    size = F.coalesce(F.length("content").cast("long"), "source_bytes").alias(
        "size_bytes"
    )
    reason = F.when(F.isnull("record_no"), Reason.BAD_XML).when(
        F.isnull("record"), Reason.OVERSIZE
    )
    return file_messages(
        records_df.withColumn("content", content),
        size,
        reason.alias("reason"),
        position="record_no",
    )


def read_xml_messages(
    spark: SparkSession,
    folder: str,
    record_tag: str,
    pattern: str = "*.xml",
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    max_bytes: int = DEFAULT_SETTINGS.max_bytes,
) -> DataFrame:
    """Read one message per record, with ``path`` and ``record_no``, and one per malformed file.

    Files can be any size; those larger than ``whole_file_bytes`` are parsed in chunks. Content is
    null for malformed files of that size and for records whose text exceeds both limits. The sink
    copies their raw bytes to its originals store.
    """
    return xml_messages(
        list_files(spark, folder, pattern), record_tag, max_bytes, whole_file_bytes
    )
