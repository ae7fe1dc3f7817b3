"""Column expressions for raw message content, which may be binary or a string."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding is any character up to U+0020. A byte order mark or no-break space is not padding.
PADDING_PATTERN = r"[\x00-\x20]*+"


def content_size(content: Column) -> Column:
    """Return the size in bytes, or 0 for null."""
    return F.coalesce(F.octet_length(content), F.lit(0)).cast("long")


def decode_content(content: Column) -> Column:
    """Decode the content as UTF-8, replacing invalid sequences with U+FFFD. Never raises."""
    return F.make_valid_utf8(content.cast("string"))


def is_blank(content: Column) -> Column:
    """Return True if the content is null, empty or only padding."""
    return content.isNull() | content.cast("string").rlike(rf"\A{PADDING_PATTERN}\z")


def is_enclosed(content: Column, *delimiters: str) -> Column:
    """Return True if a delimiter pair, such as "{}", encloses the content, ignoring padding."""
    text = content.cast("string")
    pattern = "|".join(rf"\{opening}.*\{closing}" for opening, closing in delimiters)
    opening, closing = delimiters[0]
    # Fast path: nearly all messages are unpadded and can be checked without decoding the text.
    return (
        F.when(text.startswith(opening) & text.endswith(closing), True)
        .when(
            text.rlike(rf"(?s)\A{PADDING_PATTERN}(?:{pattern}){PADDING_PATTERN}\z"),
            True,
        )
        .otherwise(False)
    )


def is_json_shaped(content: Column) -> Column:
    """Return True for ``{...}`` or ``[...]``, without validating the body. Never null."""
    return is_enclosed(content, "{}", "[]")


def guess_format(content: Column) -> Column:
    """Infer the format from the outer delimiters only: empty, json, xml or other."""
    return (
        F.when(is_json_shaped(content), "json")
        .when(is_blank(content), "empty")
        .when(is_enclosed(content, "<>"), "xml")
        .otherwise("other")
    )


def get_attribute(name: str) -> Column:
    """Return a message attribute, or null if it is missing."""
    return F.try_element_at(F.col("attributes"), F.lit(name))


def normalize_media_type(mime_type: Column) -> Column:
    """Strip the parameters from a media type and lowercase its ASCII letters."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(
        F.trim(F.substring_index(mime_type, ";", 1)), upper, upper.lower()
    )
