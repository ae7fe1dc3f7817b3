"""Estimate the uncompressed, in-memory size of rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from sluicegate.functions.content import content_size
from sluicegate.functions.names import quoted_col

_DIGEST_LENGTH = 64


def estimate_row_size(schema: StructType) -> Column:
    """Estimate a row's size in bytes.

    String and binary values count as their byte length, other atomic values as 8 bytes, and nested
    values as the byte length of their string representation.
    """

    def estimate_field_size(field: StructField) -> Column:
        value = quoted_col(field.name)
        if isinstance(field.dataType, StringType | BinaryType):
            return content_size(value)
        if isinstance(field.dataType, AtomicType):
            return F.lit(8)
        return content_size(value.cast("string"))

    return sum(map(estimate_field_size, schema), F.lit(0).cast("long"))


def compact_key(text: Column) -> Column:
    """Return a key of at most 64 bytes for comparing strings without holding them in full.

    The key is the hex SHA-256 digest of the text. Nulls and strings shorter than a digest, which
    cannot collide with one, are returned unchanged.
    """
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )
