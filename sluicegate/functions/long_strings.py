"""Extract strings that exceed the length limit of Spark's parser, and restore them after parsing.

Each long string is moved to a separate array column, where it is validated and decoded in chunks.
A short placeholder replaces it in the text, so the parser still validates the surrounding JSON.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicegate.functions.arrays import let
from sluicegate.functions.json_limits import MARKER, STRING_PATTERN

# Column that stores a record's extracted strings alongside its parsed value.
EXTRACTED_STRINGS_COL = "json_lifted"

# The parser allows strings of up to 20 million UTF-16 code units. Only text larger than
# LONG_TEXT_BYTES is scanned, and every string in it longer than CHUNK_CHARS is extracted.
LONG_TEXT_BYTES = 16_000_000
CHUNK_CHARS = 1_000_000

_PLACEHOLDER_PREFIX = f"{MARKER[:-1]}s"
_JSON_CHAR_PATTERN = r"(?:[^\\]|\\u[dD][89abAB]\w\w\\u[dD][c-fC-F]\w\w|\\u\w{4}|\\.)"


def _split_on_long_strings(text: Column) -> Column:
    """Split the text into long string literals and the segments between them."""
    short_pattern = rf'"(?:[^"\\]|\\.){{0,{CHUNK_CHARS}}}+"'
    return F.regexp_extract_all(
        text, F.lit(rf'(?s)(?:[^"]++|{short_pattern})++|{STRING_PATTERN}|".*+'), 0
    )


def _decode_string_literal(literal: Column) -> Column:
    """Decode a string literal of any length. Return null if the parser rejects any chunk."""
    body = F.substr(literal, F.lit(2), F.length(literal) - 2)
    chunks = F.regexp_extract_all(
        body, F.lit(rf"(?s){_JSON_CHAR_PATTERN}{{1,{CHUNK_CHARS}}}+"), 0
    )
    arrays = F.transform(
        chunks, lambda chunk: F.concat(F.lit('["'), chunk, F.lit('"]'))
    )
    values = F.transform(
        arrays, lambda array: F.get(F.from_json(array, "array<string>"), 0)
    )
    return let(
        values,
        lambda decoded: F.when(
            F.forall(decoded, F.isnotnull), F.array_join(decoded, "")
        ),
    )


def _quote(text: Column) -> Column:
    return F.concat(F.lit('"'), text, F.lit('"'))


def extract_long_strings(text: Column) -> Column:
    """Split text larger than ``LONG_TEXT_BYTES`` into an array of segments; otherwise return null.

    A valid long string has a decoded ``value`` and a ``stand_in`` placeholder. Any other segment
    has its ``source`` text. Equal values get equal placeholders, so duplicate long keys are still
    rejected.
    """

    def to_segment(token: Column) -> Column:
        is_long = (F.length(token) > CHUNK_CHARS) & token.rlike(
            rf"\A{STRING_PATTERN}\z"
        )
        return let(
            F.when(is_long, _decode_string_literal(token)),
            lambda value: F.struct(
                F.when(value.isNull(), token).alias("source"),
                value.alias("value"),
                F.concat(F.lit(_PLACEHOLDER_PREFIX), F.sha2(value, 256)).alias(
                    "stand_in"
                ),
            ),
        )

    segments = F.transform(_split_on_long_strings(text), to_segment)
    return F.when(F.octet_length(text) > LONG_TEXT_BYTES, segments)


def insert_placeholders(text: Column) -> Column:
    """Replace each long string found by :func:`extract_long_strings` with its placeholder."""

    def render_segment(segment: Column) -> Column:
        return F.coalesce(segment["source"], _quote(segment["stand_in"]))

    segments = F.transform(extract_long_strings(text), render_segment)
    return F.coalesce(F.array_join(segments, ""), text)


def restore_long_strings(text: Column) -> Column:
    """Restore the strings from ``EXTRACTED_STRINGS_COL`` in a parsed value's text or JSON text."""

    def replace_placeholder(acc: Column, segment: Column) -> Column:
        placeholder = segment["stand_in"]
        value = segment["value"]
        literal = F.btrim(F.to_json(F.array(value)), F.lit("[]"))
        return (
            F.when(acc == placeholder, value)
            .when(
                acc.contains(placeholder), F.replace(acc, _quote(placeholder), literal)
            )
            .otherwise(acc)
        )

    return F.aggregate(
        F.coalesce(EXTRACTED_STRINGS_COL, F.array()), text, replace_placeholder
    )
