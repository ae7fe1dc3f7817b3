"""Strict conversion of parsed JSON values (variants) to a table's column types.

Spark's casts are lenient: ``"1"`` and ``1.5`` both become the integer 1. Here a value is converted
only if its JSON representation matches the column type. String columns are the exception: they
accept any other value as its JSON text. The input row must include ``EXTRACTED_STRINGS_COL``, the
array of extracted long strings.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from sluicegate.functions import times
from sluicegate.functions.json_limits import (
    has_markers,
    restore_long_keys,
    restore_marked_values,
)
from sluicegate.functions.json_text import (
    ARRAY_ELEMENTS_TYPE,
    OBJECT_FIELDS_TYPE,
    get_marked_number_text,
)
from sluicegate.functions.long_strings import restore_long_strings

BASE64_PATTERN = r"\A(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def is_present(value: Column) -> Column:
    """Return False for a missing value or a JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def any_of(conditions: list[Column]) -> Column:
    """Combine the conditions with OR. An empty list evaluates to False."""
    return reduce(or_, conditions) if conditions else F.lit(False)


def restore_text(text: Column) -> Column:
    """Restore all marked values and placeholders in the text or JSON text of a parsed value."""
    return F.when(
        has_markers(text), restore_long_strings(restore_marked_values(text))
    ).otherwise(text)


def restore_keys(fields: Column) -> Column:
    """Restore the original keys in the field map of a JSON object."""
    return F.transform_keys(
        restore_long_keys(fields), lambda key, _: restore_long_strings(key)
    )


def _cast_if_variant_type(
    value: Column, variant_type: str, data_type: DataType
) -> Column:
    return F.when(F.schema_of_variant(value) == variant_type, value.try_cast(data_type))


def _convert_number(value: Column, data_type: DataType) -> Column:
    is_number = F.schema_of_variant(value).rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)")
    number_text = get_marked_number_text(value)
    if isinstance(data_type, DecimalType):
        # Bound the magnitude first: rounding a huge exponent digit by digit would hang the cast.
        magnitude = F.abs(number_text.try_cast("double"))
        number_text = F.when(magnitude < 1e-40, "0").when(magnitude < 1e40, number_text)
    return F.when(is_number, value.try_cast(data_type)).otherwise(
        number_text.try_cast(data_type)
    )


def _convert_variant(value: Column) -> Column:
    """Restore a variant. Very long numbers become doubles; exceeding parser limits gives null."""
    text = F.to_json(value)
    return F.when(has_markers(text), F.try_parse_json(restore_text(text))).otherwise(
        value
    )


def _convert_timestamp(value: Column) -> Column:
    from_text = times.parse_timestamp(value.try_cast("string"))
    from_seconds = times.from_epoch_seconds(
        _cast_if_variant_type(value, "BIGINT", LongType())
    )
    return times.null_if_out_of_range(F.coalesce(from_text, from_seconds))


def coerce_value(value: Column, data_type: DataType) -> Column:
    """Convert ``value`` to ``data_type``. Return null if it is missing, null or the wrong type."""
    match data_type:
        case StringType():
            return restore_text(value.try_cast("string"))
        case VariantType():
            return F.when(is_present(value), _convert_variant(value))
        case BooleanType():
            return _cast_if_variant_type(value, "BOOLEAN", data_type)
        case IntegralType():
            return _cast_if_variant_type(value, "BIGINT", data_type)
        case DecimalType():
            return _convert_number(value, data_type)
        case FloatType() | DoubleType():
            number = _convert_number(value, data_type)
            return F.when(F.abs(number) < float("inf"), number)
        case TimestampType():
            return _convert_timestamp(value)
        case TimestampNTZType():
            return times.parse_timestamp_ntz(value.try_cast("string"))
        case DateType():
            return times.parse_date(value.try_cast("string"))
        case BinaryType():
            text = restore_long_strings(
                _cast_if_variant_type(value, "STRING", StringType())
            )
            return F.when(text.rlike(BASE64_PATTERN), F.unbase64(text))
        case ArrayType(elementType=element_type):
            return F.transform(
                value.try_cast(ARRAY_ELEMENTS_TYPE),
                lambda v: coerce_value(v, element_type),
            )
        case MapType(keyType=StringType(), valueType=value_type):
            entries = restore_keys(value.try_cast(OBJECT_FIELDS_TYPE))
            return F.transform_values(entries, lambda _, v: coerce_value(v, value_type))
        case StructType():
            entries = value.try_cast(OBJECT_FIELDS_TYPE)
            members = [
                coerce_value(entries[f.name], f.dataType).alias(f.name)
                for f in data_type
            ]
            return F.when(entries.isNotNull(), F.struct(*members))
    raise TypeError(f"JSON has no form for a column of type {data_type.simpleString()}")


def _any_member_matches(value: Column, data_type: DataType, predicate) -> Column:
    """Check ``predicate(member, member_type, nullable)`` for any direct member of ``value``."""
    match data_type:
        case ArrayType(elementType=member_type, containsNull=nullable):
            members = value.try_cast(ARRAY_ELEMENTS_TYPE)
        case MapType(valueType=member_type, valueContainsNull=nullable):
            members = F.map_values(
                restore_long_keys(value.try_cast(OBJECT_FIELDS_TYPE))
            )
        case StructType():
            entries = value.try_cast(OBJECT_FIELDS_TYPE)
            conditions = [
                predicate(entries[f.name], f.dataType, f.nullable) for f in data_type
            ]
            return entries.isNotNull() & any_of(conditions)
        case _:
            return F.lit(False)
    return F.coalesce(
        F.exists(members, lambda v: predicate(v, member_type, nullable)), F.lit(False)
    )


def has_type_mismatch(
    value: Column, data_type: DataType, converted: Column | None = None
) -> Column:
    """Return True if ``value``, or any nested value, is present but does not match its type.

    Pass the result of :func:`coerce_value` as ``converted``, if available, to avoid recomputing it.
    """
    if isinstance(data_type, StringType):
        return F.lit(False)
    if converted is None:
        converted = coerce_value(value, data_type)
    nested_mismatch = _any_member_matches(
        value, data_type, lambda v, member_type, _: has_type_mismatch(v, member_type)
    )
    return (converted.isNull() & is_present(value)) | nested_mismatch


def _has_required_member(data_type: DataType) -> bool:
    match data_type:
        case ArrayType():
            return not data_type.containsNull or _has_required_member(
                data_type.elementType
            )
        case MapType():
            return not data_type.valueContainsNull or _has_required_member(
                data_type.valueType
            )
        case StructType():
            return any(
                not f.nullable or _has_required_member(f.dataType) for f in data_type
            )
    return False


def lacks_required(value: Column, data_type: DataType, nullable: bool) -> Column:
    """Return True if ``value``, or any nested value, is non-nullable but missing or null."""
    missing = [] if nullable else [~is_present(value)]
    if _has_required_member(data_type):
        missing.append(_any_member_matches(value, data_type, lacks_required))
    return any_of(missing)
