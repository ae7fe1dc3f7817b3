"""Split files into lines or CSV records, preserving their exact bytes and offsets.

A record ends at LF, and one preceding CR is treated as part of the line terminator. In CSV, an LF
after an odd number of quotes is inside a quoted field and does not end the record.

Large files are split into blocks and read in parallel, using two passes to avoid a sort. The first
counts each block's quotes and records, whose running totals give every block its initial quote
state and record number. The second reads the records that follow a line terminator in the block.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluicegate.session import materialize
from sluicegate.sources.direct import FILES_ARROW_SCHEMA, chunks_of, iter_rows
from sluicegate.sources.listing import FileListing

# Files up to this size are read by one task, and records up to this size are loaded into a row.
WHOLE_FILE_BYTES = 64 * 1024**2
BLOCK_BYTES = 32 * 1024**2

_LF, _CR, _QUOTE, _COMMA = b'\n\r",'
_RECORDS_DDL = (
    "path string, modified_at timestamp, number long, byte_offset long, source_bytes long, "
    "content binary, n_fields long"
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_records(
    listing: FileListing, is_csv: bool, max_record_bytes: int, whole_file_bytes: int
) -> DataFrame:
    """Read the non-empty records, with their file's ``path`` and ``modified_at``.

    Each record has a ``byte_offset``, a length in ``source_bytes``, and a 1-based ``number``, which
    counts empty lines unless ``is_csv``. A record over ``max_record_bytes`` is never loaded: its
    ``content`` is null, and for CSV ``n_fields`` is set unless its quoting is malformed.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            yield from _read_block_records(block, is_csv, max_record_bytes)

    whole_file_exprs = (
        "0L as start",
        "size_bytes as end",
        "false as is_quoted",
        "0L as n_before",
    )
    blocks = listing.files.selectExpr("*", *whole_file_exprs)
    if listing.largest > whole_file_bytes:
        is_large = F.col("size_bytes") > whole_file_bytes
        large_file_blocks = _blocks_with_record_counts(
            listing, listing.files.filter(is_large), is_csv
        )
        blocks = blocks.filter(~is_large).unionByName(large_file_blocks)
    return listing.dealt(blocks, F.col("end") - F.col("start")).mapInArrow(
        read_partition, _RECORDS_DDL
    )


def _blocks_with_record_counts(
    listing: FileListing, files: DataFrame, is_csv: bool
) -> DataFrame:
    """Split files into blocks, each with its initial quote state and preceding record count."""
    starts = files.selectExpr(
        "*", f"explode(sequence(0L, size_bytes - 1, {BLOCK_BYTES})) as start"
    )
    blocks = starts.withColumn(
        "end", F.least(F.col("start") + BLOCK_BYTES, "size_bytes")
    )
    counts = listing.dealt(blocks, F.col("end") - F.col("start")).mapInArrow(
        partial(_with_counts, is_csv=is_csv),
        f"{blocks.schema.toDDL()}, n_quotes long, n_if_unquoted long, n_if_quoted long",
    )
    preceding = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_quoted = F.coalesce(F.sum("n_quotes").over(preceding), F.lit(0)) % 2 == 1
    n_before = F.sum(F.expr("if(is_quoted, n_if_quoted, n_if_unquoted)")).over(
        preceding
    )
    blocks_with_state = counts.withColumn("is_quoted", is_quoted).select(
        *blocks.columns, "is_quoted", F.coalesce(n_before, F.lit(0)).alias("n_before")
    )
    return materialize(blocks_with_state, "blocks")


def _with_counts(
    batches: Iterator[pa.RecordBatch], is_csv: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.RecordBatch.from_pylist(
            [_count(block, is_csv) for block in batch.to_pylist()]
        )
        yield pa.record_batch(
            batch.columns + counts.columns, batch.column_names + counts.column_names
        )


def _count(block: dict, is_csv: bool) -> dict[str, int]:
    """Count a block's quotes, and its numbered records for both possible initial quote states."""
    start, end = block["start"], block["end"]
    # A file's first record has no preceding LF, so prepend one. Read past the end of the block to
    # tell whether its last record is empty.
    prefix = b"" if start else b"\n"
    chunks = chunks_of(block["path"], start, min(end + 2, block["size_bytes"]) - start)
    data = np.frombuffer(b"".join([prefix, *chunks, b"\n\n"]), np.uint8)
    breaks, is_odd, n_quotes = _find_line_breaks(
        data[: len(prefix) + end - start], is_csv
    )
    if is_csv:
        first_bytes = data[breaks + 1]
        second_bytes = data[breaks + 2]
        is_odd = is_odd[
            (first_bytes != _LF) & ((first_bytes != _CR) | (second_bytes != _LF))
        ]
    n_odd = int(is_odd.sum())
    return {
        "n_quotes": n_quotes,
        "n_if_unquoted": len(is_odd) - n_odd,
        "n_if_quoted": n_odd,
    }


def _find_line_breaks(
    data: np.ndarray, is_csv: bool
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the LF offsets, whether each follows an odd number of quotes, and the quote count."""
    breaks = np.flatnonzero(data == _LF)
    quotes = np.flatnonzero(data == _QUOTE) if is_csv else breaks[:0]
    return breaks, np.searchsorted(quotes, breaks) % 2 == 1, len(quotes)


def _iter_record_bounds(
    block: dict, is_csv: bool, max_record_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, bytes, int]]:
    """Yield, per chunk, record start and end offsets, the buffered bytes and their file offset.

    The buffered bytes contain every yielded record that does not exceed ``max_record_bytes``.
    """
    start = block["start"]
    end = block["end"]
    is_quoted = block["is_quoted"]
    # Except in the first block, the leading bytes belong to an earlier block's last record.
    min_begin = start + 1 if start else 0
    begin = start
    position = start
    buffer = bytearray()
    for chunk in chain(
        chunks_of(block["path"], start, block["size_bytes"] - start), [b""]
    ):
        breaks, is_odd, n_quotes = _find_line_breaks(
            np.frombuffer(chunk, np.uint8), is_csv
        )
        ends = position + (
            breaks[is_odd == is_quoted] if chunk else np.zeros(1, np.int64)
        )
        is_quoted ^= n_quotes % 2 == 1
        buffer += chunk
        position += len(chunk)
        if len(ends):
            data = bytes(buffer)
            offset = position - len(buffer)
            begins = np.append(begin, ends[:-1] + 1)
            begin = int(ends[-1]) + 1
            if chunk:
                last_bytes = np.frombuffer(data, np.uint8)[ends - offset - 1]
                ends -= (ends > begins) & (last_bytes == _CR)
            in_block = (begins >= min_begin) & (begins <= end)
            yield begins[in_block], ends[in_block], data, offset
            del buffer[: begin - offset]
        if begin > end or (begin < min_begin and position >= end):
            return
        if position - begin > max_record_bytes + 1:
            del buffer[:-1]


def _read_block_records(
    block: dict, is_csv: bool, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    n_before = block["n_before"]
    for begins, ends, data, offset in _iter_record_bounds(
        block, is_csv, max_record_bytes
    ):
        is_nonempty = ends > begins
        is_counted = is_nonempty | (not is_csv)
        numbers = n_before + np.cumsum(is_counted)
        n_before += int(is_counted.sum())
        begins, lengths = begins[is_nonempty], (ends - begins)[is_nonempty]
        spans = list(zip((begins - offset).tolist(), lengths.tolist()))
        contents = [
            data[pos : pos + n] if n <= max_record_bytes else None for pos, n in spans
        ]
        n_fields = [
            (
                _count_fields(block["path"], offset + pos, n)
                if is_csv and n > max_record_bytes
                else None
            )
            for pos, n in spans
        ]
        file_cols = {
            name: pa.repeat(
                pa.scalar(block[name], FILES_ARROW_SCHEMA.field(name).type), len(spans)
            )
            for name in ("path", "modified_at")
        }
        record_cols = {
            "number": numbers[is_nonempty],
            "byte_offset": begins,
            "source_bytes": lengths,
            "content": pa.array(contents, pa.binary()),
            "n_fields": pa.array(n_fields, pa.int64()),
        }
        if spans:
            yield pa.record_batch(file_cols | record_cols)


def _count_fields(path: str, start: int, length: int) -> int | None:
    """Count a CSV record's fields, reading it in chunks. Return None if its quoting is malformed."""
    n_fields, is_quoted, prev_byte = 1, False, b","
    for chunk in chunks_of(path, start, length):
        data = np.frombuffer(prev_byte + chunk, np.uint8)
        is_quote = data == _QUOTE
        is_comma = data == _COMMA
        is_text = ~(is_quote | is_comma)
        in_quotes = np.logical_xor.accumulate(np.append(is_quoted, is_quote[1:]))
        quote_adjoins_text = (is_quote[1:] & is_text[:-1]) | (
            is_quote[:-1] & is_text[1:]
        )
        if (quote_adjoins_text & ~in_quotes[:-1]).any():
            return None
        n_fields += int((is_comma[1:] & ~in_quotes[:-1]).sum())
        is_quoted, prev_byte = in_quotes[-1], chunk[-1:]
    return None if is_quoted else n_fields
