"""Group dead letters by defect, so that each group points to a single producer bug."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicegate.functions.content import decode_content, is_blank
from sluicegate.functions.json_text import OBJECT_FIELDS_TYPE
from sluicegate.operators.dead_letters import diagnose_dead_letters
from sluicegate.outcomes import Reason

# Defect patterns for text that fails screening. The first match determines the label.
SHAPE_DEFECT_PATTERNS = {
    "byte_order_mark": r"\A\x{FEFF}",
    "unicode_padding": r"\A\s*+[\p{Z}&&[^ ]]|[}\]]\s*+[\p{Z}&&[^ ]][\s\p{Z}]*+\z",
    "wrong_closing_bracket": r"(?s)\A\s*+(?:\{.*\]|\[.*\})\s*+\z",
    "cut_short": r"\A\s*+[{\[]",
    "xml": r"(?s)\A\s*+<.*>\s*+\z",
    "bare_json_value": r'(?s)\A\s*+(?:".*"|-?[\d.]++|true|false|null)\s*+\z',
    "gzip": r"\A\x1F\x{FFFD}\x08",
    "binary": r"[\x00-\x08\x0E-\x1F\x{FFFD}]",
    "csv": r"\A[^, ]*+(?:,(?! )[^,]*+){2}",
}

JSON_STRING_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"'
# Defect patterns for malformed JSON, matched after every string literal has been emptied.
SYNTAX_DEFECT_PATTERNS = {
    "cut_short": r'\A(?:[^"]++|"")*+"',
    "single_quotes": r"[{\[,:]\s*+'",
    "unquoted_keys": r"[{,]\s*+[\p{L}_][\w.-]*+\s*+:",
    "trailing_comma": r",\s*+[}\]]",
    "non_finite_number": r"NaN|Infinity",
    "leading_zero": r"[:\[,]\s*+-?0\d",
    "missing_separator": r'""\s*+["{\[\d]|[\d}\]]\s*+"',
    "several_values": r"[}\]]\s*+[{\[]",
    "control_character": r"[\x00-\x08\x0B\x0C\x0E-\x1F]",
    "comment": r"//|/\*",
}

INVALID_ESCAPE_PATTERN = r'\A(?:[^\\]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+\\'
CONTROL_CHARACTER_PATTERN = r"[\x00-\x1F]"
EMPTY_ARRAY_PATTERN = r"\A\s*+\[\s*+\]"


def _first_matching_label(text: Column, patterns: dict[str, str]) -> Column:
    return F.coalesce(
        *(F.when(text.rlike(pattern), label) for label, pattern in patterns.items())
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _classify_shape_defect(text: Column) -> Column:
    empty_label = F.when(is_blank(text), "empty")
    return F.coalesce(
        empty_label,
        _first_matching_label(text, SHAPE_DEFECT_PATTERNS),
        F.lit("plain_text"),
    )


def _classify_syntax_defect(text: Column) -> Column:
    masked_text = F.regexp_replace(text, JSON_STRING_PATTERN, '""')
    keys = F.json_object_keys(text)
    n_values = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    has_control_char_in_string = _count_matches(
        text, CONTROL_CHARACTER_PATTERN
    ) > _count_matches(masked_text, CONTROL_CHARACTER_PATTERN)
    return F.coalesce(
        _first_matching_label(masked_text, SYNTAX_DEFECT_PATTERNS),
        F.when(n_values > 1, "several_values")
        .when(F.array_size(F.array_distinct(keys)) < F.array_size(keys), "repeated_key")
        .when(
            _count_matches(masked_text, r"[{\[]")
            != _count_matches(masked_text, r"[}\]]"),
            "unbalanced_brackets",
        )
        .when(text.rlike(INVALID_ESCAPE_PATTERN), "bad_escape")
        .when(has_control_char_in_string, "control_character")
        # If the lenient json_object_keys parse succeeded, only a nested duplicate key remains.
        .when(keys.isNotNull(), "repeated_nested_key").otherwise("other_syntax"),
    )


def _mask_rejected_values(text: Column, field_names: Column) -> Column:
    """Format fields as ``name=value``, masking each digit as ``9`` and each run of words as ``a``."""
    fields = F.try_parse_json(text).try_cast(OBJECT_FIELDS_TYPE)

    def mask_field(name: Column) -> Column:
        digits_masked = F.regexp_replace(F.to_json(fields[name]), r"\d", "9")
        return F.concat_ws(
            "=", name, F.regexp_replace(digits_masked, r"\p{L}[\p{L} ]*+", "a")
        )

    return F.array_join(F.transform(field_names, mask_field), ", ")


def label_defects(dead_letters: DataFrame, schema: StructType) -> DataFrame:
    """Add ``diagnosis`` and ``damage``, a defect label shared by dead letters from the same bug.

    Unparseable text is labelled by defect type, such as ``cut_short`` or ``trailing_comma``. A
    schema violation is labelled by the offending fields, such as ``event_time="99.99.9999"``.
    """
    text = F.col("_text")
    reason = F.col("reason")
    bad_fields = F.col("bad_fields")
    array_defect = F.when(text.rlike(EMPTY_ARRAY_PATTERN), "empty_array").otherwise(
        "array"
    )
    defect = (
        F.when(reason.isNull(), "none")
        .when(reason == Reason.OVERSIZE, "too_large")
        .when(reason == Reason.NOT_JSON, _classify_shape_defect(text))
        .when(reason == Reason.MALFORMED_JSON, _classify_syntax_defect(text))
        .when(reason == Reason.NOT_OBJECT, array_defect)
        .when(reason == Reason.TYPE_MISMATCH, _mask_rejected_values(text, bad_fields))
        .otherwise(F.array_join(bad_fields, ", "))
    )
    diagnosed = diagnose_dead_letters(dead_letters, schema).withColumn(
        "_text", decode_content(F.col("content"))
    )
    return diagnosed.withColumn("damage", defect).drop("_text")


def summarize_defects(dead_letters: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per defect with counts, the most affected stream, time range and an example."""
    return (
        label_defects(dead_letters, schema)
        .select("record_id", "stream_id", "failed_at", "diagnosis", "damage")
        .distinct()
        .groupBy("diagnosis", "damage", "stream_id")
        .agg(
            F.count("*").alias("n"),
            F.min("failed_at").alias("first_failed_at"),
            F.max("failed_at").alias("last_failed_at"),
            F.min("record_id").alias("example_record_id"),
        )
        .groupBy("diagnosis", "damage")
        .agg(
            F.sum("n").alias("n_letters"),
            F.count("*").alias("n_lanes"),
            F.expr("min_by(stream_id, struct(-n, stream_id)) as worst_stream_id"),
            F.min("first_failed_at").alias("first_failed_at"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.min("example_record_id").alias("example_record_id"),
        )
    )
