"""Read CSV exports (RFC 4180) as JSON messages.

Spark's CSV reader rewrites line breaks inside quoted fields and cannot split a file that has any,
so this module uses quote-aware splitting: a line break ends a record only outside quotes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicegate.functions.content import content_size, decode_content
from sluicegate.functions.json_text import to_json_text
from sluicegate.outcomes import Reason
from sluicegate.settings import DEFAULT_SETTINGS
from sluicegate.sources.files import file_messages
from sluicegate.sources.listing import FileListing, list_files
from sluicegate.sources.records import WHOLE_FILE_BYTES, read_records

FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+),'


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))


def from_csv_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert each CSV ``record`` to a JSON object of strings in ``content``.

    Empty fields become null. A record without exactly one field per column is passed through
    unchanged, with ``reason`` set to ``bad_csv``.
    """
    terminated = F.concat(decode_content(F.col("record")), F.lit(","))
    is_valid = F.col("_fits")
    values = F.transform(
        F.regexp_extract_all(terminated, F.lit(FIELD_PATTERN), 1), _unquote_field
    )
    as_json = to_json_text(F.map_from_arrays(F.lit(list(columns)), values))
    as_json = as_json.cast(records.schema["record"].dataType)
    return (
        records.withColumn(
            "_fits", terminated.rlike(rf"\A(?:{FIELD_PATTERN}){{{len(columns)}}}\z")
        )
        .withColumns(
            {
                "content": F.when(is_valid, as_json).otherwise(F.col("record")),
                "reason": F.when(is_valid, None).otherwise(Reason.BAD_CSV),
            }
        )
        .drop("_fits")
    )


def csv_messages(
    listing: FileListing, columns: Sequence[str], max_bytes: int, whole_file_bytes: int
) -> DataFrame:
    """Read the listed CSV files as messages; see :func:`read_csv_messages`."""
    # The JSON is never shorter than its CSV record, so a record too large to load is oversized.
    records = read_records(
        listing, True, max(max_bytes, whole_file_bytes), whole_file_bytes
    )
    records = records.filter("number > 1").withColumn("record_no", F.col("number") - 1)
    converted = from_csv_records(
        records.withColumnRenamed("content", "record"), columns
    )
    is_loaded = F.col("record").isNotNull()
    size = F.when(is_loaded, content_size(F.col("content"))).otherwise(
        F.col("source_bytes")
    )
    reason = F.when(F.col("n_fields") == len(columns), Reason.OVERSIZE).otherwise(
        F.col("reason")
    )
    return file_messages(
        converted,
        size.alias("size_bytes"),
        reason.alias("reason"),
        position="record_no",
    )


def read_csv_messages(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    pattern: str = "*.csv",
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    max_bytes: int = DEFAULT_SETTINGS.max_bytes,
) -> DataFrame:
    """Read one message per CSV record, with its ``path`` and 1-based ``record_no``.

    Empty lines and each file's header (its first record) are skipped. Files larger than
    ``whole_file_bytes`` are split into blocks and read in parallel. One unbalanced quote can turn
    the rest of a file into a single record, so a record that exceeds both limits is not loaded into
    memory. It is rejected with the same reason a smaller one would get, and the sink copies its
    bytes to the raw payload store.
    """
    return csv_messages(
        list_files(spark, folder, pattern), columns, max_bytes, whole_file_bytes
    )
