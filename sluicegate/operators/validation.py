"""Validate messages against a table schema and convert them to typed rows.

Each message is parsed once. These operators are stateless and do not shuffle, so they also work on
streaming DataFrames.
"""

import json
from functools import cache, lru_cache
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicegate.functions import coercion
from sluicegate.functions.content import content_size, decode_content
from sluicegate.functions.json_limits import is_data_key, get_original_key
from sluicegate.functions.json_text import (
    ARRAY_ELEMENTS_TYPE,
    OBJECT_FIELDS_TYPE,
    parse_with_checksum,
    is_checksum_valid,
    extract_parsed_value,
)
from sluicegate.functions.long_strings import (
    EXTRACTED_STRINGS_COL,
    extract_long_strings,
    restore_long_strings,
)
from sluicegate.operators.screening import ensure_reason_column, with_screen_reason
from sluicegate.operators.steps import Steps, apply_steps, pushdown_barrier
from sluicegate.outcomes import Reason
from sluicegate.settings import DEFAULT_SETTINGS, IngestSettings


@cache
def _parse_steps() -> Steps:
    reason, text = F.col("reason"), F.col("_text")
    malformed_reason = F.when(
        ~is_checksum_valid(F.col("_sealed"), text), Reason.MALFORMED_JSON
    )
    return (
        {"_text": F.when(reason.isNull(), decode_content(F.col("content")))},
        {
            "_sealed": parse_with_checksum(text),
            EXTRACTED_STRINGS_COL: extract_long_strings(text),
        },
        pushdown_barrier("_sealed"),
        {"reason": F.coalesce(reason, malformed_reason)},
    )


@cache
def _object_fields() -> Column:
    return F.when(
        F.col("reason").isNull(),
        extract_parsed_value(F.col("_sealed"), OBJECT_FIELDS_TYPE),
    )


@cache
def _not_object_reason() -> Column:
    return F.coalesce(
        "reason", F.when(F.col("json_fields").isNull(), Reason.NOT_OBJECT)
    )


def json_wellformed(messages: DataFrame) -> DataFrame:
    """Add ``wellformed``: whether the content is exactly one JSON value with no duplicate keys."""
    text = decode_content(F.col("content"))
    steps = (
        {"wellformed": is_checksum_valid(parse_with_checksum(text), text)},
        pushdown_barrier("wellformed"),
    )
    return apply_steps(messages, steps)


def parse_records(messages: DataFrame) -> DataFrame:
    """Add ``json_fields``, a map of each object's top-level keys to values, and set ``reason``.

    ``json_fields`` is null if the message already has a reason, is malformed or is not an object.
    Very long keys and strings are replaced by placeholders, which
    :mod:`sluicegate.functions.coercion` restores from the additional ``json_lifted`` column.
    """
    steps = ({"json_fields": _object_fields()}, {"reason": _not_object_reason()})
    records = apply_steps(ensure_reason_column(messages), _parse_steps() + steps)
    return records.drop("_text", "_sealed")


def explode_arrays(messages: DataFrame) -> DataFrame:
    """Like :func:`parse_records`, but explode top-level arrays into one row per element.

    ``element_no`` is zero-based. Each element's JSON text becomes its content, so it can be stored
    and retried independently; rows that already have an ``element_no`` are not exploded again.
    All other messages, including empty arrays, keep their row and content.
    """
    if "element_no" not in messages.columns:
        messages = messages.selectExpr("*", "cast(null as int) as element_no")
    can_explode = F.col("reason").isNull() & F.col("element_no").isNull()
    elements = F.when(
        can_explode, extract_parsed_value(F.col("_sealed"), ARRAY_ELEMENTS_TYPE)
    )
    exploded_df = apply_steps(ensure_reason_column(messages), _parse_steps()).select(
        "*", F.posexplode_outer(elements).alias("_index", "_element")
    )
    element = F.col("_element")
    is_element = F.col("_index").isNotNull()
    element_json = coercion.restore_text(F.to_json(element)).cast(
        messages.schema["content"].dataType
    )
    fields = F.when(is_element, element.try_cast(OBJECT_FIELDS_TYPE)).otherwise(
        _object_fields()
    )
    records = exploded_df.withColumns(
        {
            "content": F.when(is_element, element_json).otherwise(F.col("content")),
            "json_fields": fields,
        }
    )
    updates = {
        "element_no": F.coalesce("_index", "element_no", F.lit(0)),
        "reason": _not_object_reason(),
    }
    if "size_bytes" in messages.columns:
        element_size = F.when(is_element, content_size(F.col("content")))
        updates["size_bytes"] = F.coalesce(element_size, "size_bytes")
    return records.withColumns(updates).drop("_text", "_sealed", "_index", "_element")


@cache
def _empty_string_array() -> Column:
    return F.array().cast("array<string>")


def _flagged_names(flags: dict[str, Column]) -> Column:
    """Return an array of the names whose flag is true, in code point order."""
    name_arrays = (
        F.when(flags[n], F.array(F.lit(n))).otherwise(_empty_string_array())
        for n in sorted(flags)
    )
    return F.concat(*name_arrays)


@lru_cache(maxsize=64)
def _schema_validation_steps(schema_json: str, reject_unknown: bool) -> Steps:
    schema = StructType.fromJson(json.loads(schema_json))
    fields = F.col("json_fields")
    reason = F.col("reason")

    conversions = {}
    typed_cols = []
    mismatch_flags = {}
    missing_flags = {}
    for index, field in enumerate(schema):
        value = fields[field.name]
        converted = F.col(f"_typed_{index}")
        conversions[f"_typed_{index}"] = coercion.coerce_value(value, field.dataType)
        typed_cols.append(converted.alias(field.name))
        mismatch_flags[field.name] = coercion.has_type_mismatch(
            value, field.dataType, converted
        )
        missing_flags[field.name] = coercion.lacks_required(
            value, field.dataType, field.nullable
        )
    # The lambda also stops whole-stage codegen from fusing the conversions with the parse. The fused
    # method is too large for the JVM to JIT-compile and runs at half the speed.
    unknown_keys = F.filter(
        F.map_keys(fields), lambda key: ~key.isin(schema.names) & is_data_key(key)
    )
    unknown_keys = F.transform(
        unknown_keys, lambda key: restore_long_strings(get_original_key(fields, key))
    )

    error_columns = {
        Reason.TYPE_MISMATCH: "_mismatched",
        Reason.MISSING_REQUIRED: "_missing",
    }
    if reject_unknown:
        error_columns = {Reason.UNKNOWN_FIELD: "unknown_fields"} | error_columns
    reason_exprs = [
        F.when(F.size(column) > 0, error) for error, column in error_columns.items()
    ]
    bad_field_exprs = [
        F.when(reason == error, F.col(column))
        for error, column in error_columns.items()
    ]
    row = F.when(reason.isNull(), F.struct(*typed_cols))
    return (
        conversions
        | {
            "unknown_fields": F.coalesce(
                F.sort_array(unknown_keys), _empty_string_array()
            )
        },
        {
            "_mismatched": _flagged_names(mismatch_flags),
            "_missing": _flagged_names(missing_flags),
        },
        {"reason": F.coalesce(reason, *reason_exprs)},
        pushdown_barrier("reason"),
        {"bad_fields": F.coalesce(*bad_field_exprs, _empty_string_array()), "row": row},
    )


def schema_check(
    messages: DataFrame,
    schema: StructType,
    unknown_fields: Literal["reject", "ignore"] = "reject",
) -> DataFrame:
    """Validate each record against ``schema``.

    Takes raw messages or the output of :func:`parse_records` or :func:`explode_arrays`, and adds:

    - ``reason``: the first of ``malformed_json``, ``not_object``, ``unknown_field``,
      ``type_mismatch`` and ``missing_required`` that applies, otherwise null;
    - ``bad_fields``: the top-level keys that caused that reason;
    - ``unknown_fields``: the top-level keys not in the schema, whether or not they are rejected;
    - ``row``: the typed row as a struct, or null if ``reason`` is set.
    """
    records = messages if "json_fields" in messages.columns else parse_records(messages)
    steps = _schema_validation_steps(schema.json(), unknown_fields == "reject")
    typed_col_names = (f"_typed_{index}" for index in range(len(schema)))
    validated_df = apply_steps(records, steps)
    return validated_df.drop(
        "json_fields",
        EXTRACTED_STRINGS_COL,
        "_mismatched",
        "_missing",
        *typed_col_names,
    )


def validate(
    messages: DataFrame,
    schema: StructType,
    settings: IngestSettings = DEFAULT_SETTINGS,
    max_bytes: Column | None = None,
) -> DataFrame:
    """Run every check in order: size, shape, syntax, schema.

    Adds ``size_bytes`` and the columns of :func:`schema_check`. ``max_bytes`` is an optional
    per-row size limit that overrides the one in ``settings``.
    """
    screened_df = with_screen_reason(
        messages, settings.max_bytes if max_bytes is None else max_bytes
    )
    records = (
        explode_arrays(screened_df)
        if settings.split_arrays
        else parse_records(screened_df)
    )
    return schema_check(records, schema, settings.unknown_fields)


def to_rows(
    messages: DataFrame, schema: StructType, settings: IngestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the typed rows of all messages that pass validation."""
    return validate(messages, schema, settings).filter("reason is null").select("row.*")
