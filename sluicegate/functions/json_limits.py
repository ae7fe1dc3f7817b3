"""Rewrite JSON that exceeds Spark's nesting depth or key length limits, and restore it afterwards.

The rewritten text is valid if and only if the original is, so the parser still does the validation.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicegate.functions.arrays import let

STRING_PATTERN = r'"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"'

# Prefix for strings that encode other JSON text. It is random, so neither it nor the markers
# derived from it collide with the input.
MARKER = f"{uuid.uuid4().hex[:16]}:"
_QUOTE, _BACKSLASH, _KEY = (f"{MARKER[:-1]}{letter}" for letter in "qbk")

# The parser allows 1,000 nesting levels and keys of 50,000 UTF-16 code units (up to two per
# character).
_MAX_PARSER_DEPTH = 1000
_LONG_KEY_THRESHOLD = 25_000
_MAX_PARSED_DEPTH = 256


def may_exceed_limits(text: Column) -> Column:
    """Return True if the text is long enough, or has enough brackets, to risk a parser limit."""
    n_opening = F.length(text) - F.length(F.translate(text, "[{", ""))
    return (F.length(text) > _LONG_KEY_THRESHOLD) | (n_opening >= _MAX_PARSER_DEPTH - 1)


def rewrite_within_limits(text: Column) -> Column:
    """Rewrite a JSON array or object as an array whose first element encodes ``text``.

    In that element, containers nested deeper than 256 levels become marked strings of compact JSON.
    The remaining elements list every container in ``text`` with its nested containers emptied, so
    that the parser still validates them.
    """

    def build_array(tokens: Column) -> Column:
        return F.concat(
            F.lit("["),
            _stringify_deep_containers(tokens),
            F.lit(","),
            _flatten_deep_containers(tokens),
            F.lit("]"),
        )

    return _encode_long_keys(let(_pieces(text), build_array))


def _pieces(text: Column) -> Column:
    """Split the text after each bracket outside a string, tagging tokens with their depth."""

    def add_levels(indexed_tokens: Column) -> Column:
        # The opening (or closing) bracket at index n follows n brackets of the same kind. All other
        # preceding brackets are of the opposite kind, which gives the depth without a running sum.
        opening = F.transform(
            F.filter(indexed_tokens, lambda token: token["opens"]),
            lambda token, n: token.withField("level", 2 * n - token["place"]),
        )
        closing = F.transform(
            F.filter(indexed_tokens, lambda token: ~token["opens"]),
            lambda token, n: token.withField("level", token["place"] - 2 * n),
        )
        return F.sort_array(F.concat(opening, closing))

    def to_token_struct(token: Column, index: Column) -> Column:
        is_opening = token.endswith("[") | token.endswith("{")
        return F.struct(
            index.alias("place"), token.alias("text"), is_opening.alias("opens")
        )

    tokens = F.regexp_extract_all(
        text, F.lit(rf'\G(?:{STRING_PATTERN}|[^"\[\]{{}}]++)*+[\[\]{{}}]'), 0
    )
    return let(F.transform(tokens, to_token_struct), add_levels)


def _stringify_deep_containers(tokens: Column) -> Column:
    def render_token(token: Column) -> Column:
        text = token["text"]
        level = token["level"]
        is_opening = token["opens"]
        compact = F.regexp_replace(text, rf"({STRING_PATTERN})|\s++", "$1")
        escaped = _replace_literal(
            _replace_literal(compact, "\\", _BACKSLASH), '"', _QUOTE
        )
        return (
            F.when(
                (level == _MAX_PARSED_DEPTH) & is_opening,
                F.regexp_replace(text, r".\z", f'"{MARKER}$0'),
            )
            .when(
                (level == _MAX_PARSED_DEPTH + 1) & ~is_opening,
                F.concat(escaped, F.lit('"')),
            )
            .when(level > _MAX_PARSED_DEPTH, escaped)
            .otherwise(text)
        )

    return F.array_join(F.transform(tokens, render_token), "")


def _flatten_deep_containers(tokens: Column) -> Column:
    def to_fragments(token: Column) -> Column:
        def make_fragment(level: Column, text: Column) -> Column:
            return F.struct(
                level.alias("level"), token["place"].alias("place"), text.alias("text")
            )

        bracket = F.substring(token["text"], -1, 1)
        closed = F.concat(token["text"], F.translate(bracket, "[{]}", "]}"))
        child_start = F.when(token["opens"], F.concat(F.lit(","), bracket))
        return F.array(
            make_fragment(token["level"], closed),
            make_fragment(token["level"] + 1, child_start),
        )

    return F.array_join(
        F.sort_array(F.flatten(F.transform(tokens, to_fragments)))["text"], ""
    )


def _encode_long_keys(text: Column) -> Column:
    """Replace each long key with two placeholder keys: one for its text and one for its value."""

    def encode_key(token: Column) -> Column:
        key = F.regexp_extract(token, rf"\A({STRING_PATTERN})\s*+:\z", 1)
        decoded = F.get_json_object(F.concat(F.lit("["), key, F.lit("]")), "$[0]")
        hashed_key = F.concat(F.lit(f'"{_KEY}'), F.sha2(decoded, 256))
        placeholders = F.concat(
            hashed_key, F.lit('":'), key, F.lit(","), hashed_key, F.lit('v":')
        )
        is_long = (F.octet_length(token) > _LONG_KEY_THRESHOLD) & (
            F.length(decoded) > _LONG_KEY_THRESHOLD
        )
        return F.when(is_long, placeholders).otherwise(token)

    tokens = F.regexp_extract_all(
        text, F.lit(rf'\G(?:{STRING_PATTERN}(?:\s*+:)?|[^"]++)'), 0
    )
    return F.array_join(F.transform(tokens, encode_key), "")


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def has_markers(text: Column) -> Column:
    """Return True if the text of a parsed value contains marked values or placeholders."""
    return text.contains(MARKER[:-1])


def restore_marked_values(text: Column) -> Column:
    """Restore marked numbers, deep containers and long keys in a parsed value's text or JSON."""
    pattern = rf'\A{MARKER}|"{MARKER}([^"]*+)"|"{_KEY}\w{{64}}":({STRING_PATTERN}),"{_KEY}\w{{65}}"'
    return _replace_literal(
        _replace_literal(F.regexp_replace(text, pattern, "$1$2"), _QUOTE, '"'),
        _BACKSLASH,
        "\\",
    )


def is_data_key(key: Column) -> Column:
    """Return False for a placeholder key that only stores the text of a long key."""
    return ~key.startswith(_KEY) | key.endswith("v")


def get_original_key(fields: Column, key: Column) -> Column:
    """Return the original text of ``key``, resolving a placeholder through the ``fields`` map."""
    original_key = fields[F.substring(key, 1, len(_KEY) + 64)]
    return F.when(key.startswith(_KEY), original_key.try_cast("string")).otherwise(key)


def restore_long_keys(fields: Column) -> Column:
    """Replace each pair of placeholder keys in an object's field map with the original long key."""

    def restore_entries(entries: Column) -> Column:
        data_entries = F.map_filter(entries, lambda key, _: is_data_key(key))
        return F.transform_keys(
            data_entries, lambda key, _: get_original_key(entries, key)
        )

    return let(fields, restore_entries)
