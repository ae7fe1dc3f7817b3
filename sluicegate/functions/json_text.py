"""Strict JSON parsing and lossless JSON serialization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicegate.functions.arrays import let
from sluicegate.functions.json_limits import (
    MARKER,
    STRING_PATTERN,
    may_exceed_limits,
    rewrite_within_limits,
)
from sluicegate.functions.long_strings import insert_placeholders

OBJECT_FIELDS_TYPE = "map<string,variant>"
ARRAY_ELEMENTS_TYPE = "array<variant>"

# Spark's defaults would drop null fields and truncate timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# The parser reads numbers with an exponent, or with more digits than a decimal holds, as doubles.
# To preserve precision, encode them as strings prefixed with a marker that no input contains.
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_INEXACT_NUMBER_PATTERN = (
    rf"(?=[-\d.]{{39}}|[-\d.]++[eE]){_NUMBER_PATTERN}(?=\s*+[,\]}}])"
)
_NEXT_INEXACT_NUMBER_PATTERN = rf'((?:{STRING_PATTERN}|[^"\d-]++|(?!{_INEXACT_NUMBER_PATTERN})[\d-][-+.\deE]*+)*+)({_INEXACT_NUMBER_PATTERN})'


def _mark_inexact_numbers(text: Column) -> Column:
    marked = F.regexp_replace(
        text, rf"\G{_NEXT_INEXACT_NUMBER_PATTERN}", f'$1"{MARKER}$2"'
    )
    return F.when(text.rlike(rf"\A{_NEXT_INEXACT_NUMBER_PATTERN}"), marked).otherwise(
        text
    )


def get_marked_number_text(value: Column) -> Column:
    """Return the source text of a number encoded as a marked string, or null for other values."""
    text = value.try_cast("string")
    return F.when(text.startswith(MARKER), F.substr(text, F.lit(len(MARKER) + 1)))


def parse_with_checksum(text: Column) -> Column:
    """Parse ``[text, checksum]``, where the checksum is a hash of the text. Null on a syntax error.

    The variant parser rejects anything invalid under RFC 8259, as well as duplicate keys, but stops
    reading after the first value. The checksum is only parsed as the second element if the text is
    exactly one value, which detects trailing content without a second parse.

    Rejected text is rewritten and parsed again only if it may have exceeded the limits on depth,
    key length or string length. Read the values with :mod:`sluicegate.functions.coercion`, which
    restores marked values and placeholders.
    """

    def wrap_with_checksum(json: Column) -> Column:
        return F.concat(
            F.lit("["), json, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
        )

    rewritten = let(
        rewrite_within_limits(wrap_with_checksum(insert_placeholders(text))),
        _mark_inexact_numbers,
    )
    fallback = F.try_variant_get(F.try_parse_json(rewritten), "$[0]", "variant")
    parsed = F.try_parse_json(wrap_with_checksum(_mark_inexact_numbers(text)))
    return F.coalesce(parsed, F.when(may_exceed_limits(text), fallback))


def is_checksum_valid(parsed: Column, text: Column) -> Column:
    """Return True if :func:`parse_with_checksum` parsed ``text`` as one strict JSON value."""
    return F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))


def extract_parsed_value(parsed: Column, data_type: str) -> Column:
    """Return the parsed value as ``data_type``, or null if it cannot be cast."""
    return F.try_variant_get(parsed, "$[0]", data_type)


def to_json_text(value: Column) -> Column:
    """Serialize to compact JSON, preserving nulls and microseconds, with timestamps in UTC."""
    return F.to_json(value, LOSSLESS_JSON_OPTIONS)
