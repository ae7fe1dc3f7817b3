"""Reference validation and type conversion for a single message."""

import json
import re
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

MAX_MESSAGE_BYTES = 1_048_576
TRIM_CHARS = "".join(map(chr, range(0x21)))
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
TIMESTAMP_PATTERN = re.compile(
    r"(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):(\d\d))?",
    re.ASCII,
)


class TypeMismatchError(Exception):
    pass


@dataclass
class ValidationResult:
    reason: str | None
    row: dict | None = None
    bad_fields: list[str] = field(default_factory=list)
    unknown: list[str] = field(default_factory=list)

    @property
    def route(self):
        return "failure" if self.reason else "success"


def as_bytes(content):
    return content.encode() if isinstance(content, str) else content


def byte_size(content):
    return len(as_bytes(content) or b"")


def decode_content(content):
    return None if content is None else as_bytes(content).decode("utf-8", "replace")


def get_screening_error(content, limit=MAX_MESSAGE_BYTES):
    if byte_size(content) > limit:
        return "oversize"
    trimmed = (decode_content(content) or "").strip(TRIM_CHARS)
    return (
        None
        if len(trimmed) > 1 and trimmed[0] + trimmed[-1] in ("{}", "[]")
        else "not_json"
    )


def parse_strict_json(content):
    """Parse strict JSON, reading floats as ``Decimal``. Raise ``ValueError`` if it is invalid."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(
        decode_content(content),
        object_pairs_hook=reject_duplicate_keys,
        parse_constant=reject_constant,
        parse_float=Decimal,
    )


def compact(value):
    """Serialize to compact JSON with sorted keys and no trailing fractional zeros.

    This is one of several accepted serializations.
    """
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(k)}:{compact(value[k])}" for k in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    if isinstance(value, Decimal):
        return format(value.normalize(), "f")
    return json.dumps(value, ensure_ascii=False)


def parse_timestamp_parts(text):
    """Return the wall-clock time and UTC offset of a timestamp string, or ``None`` if invalid."""
    match = TIMESTAMP_PATTERN.fullmatch(text)
    if not match or match[1][11:13] == "24":
        return None
    hours = int(match[3] or 0)
    minutes = int(match[4] or 0)
    if minutes > 59 or hours * 60 + minutes > 18 * 60:
        return None
    try:
        wall_clock = datetime.fromisoformat(match[1]).replace(tzinfo=UTC)
    except ValueError:
        return None
    return wall_clock, timedelta(hours=hours, minutes=minutes) * (
        -1 if match[2] == "-" else 1
    )


def require(condition):
    if not condition:
        raise TypeMismatchError


def to_string(value):
    return value if isinstance(value, str) else compact(value)


def to_timestamp(value):
    try:
        if type(value) is int:
            return EPOCH + timedelta(seconds=value)
        require(isinstance(value, str) and parse_timestamp_parts(value))
        wall_clock, offset = parse_timestamp_parts(value)
        return wall_clock - offset
    except OverflowError:
        raise TypeMismatchError from None


def to_bigint(value):
    require(type(value) is int and -(2**63) <= value < 2**63)
    return value


def to_score(value):
    require(type(value) in (int, Decimal) and abs(value) < 10_000)
    score = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
    require(abs(score) < 10_000)
    return score


def to_date(value):
    require(
        isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", value, re.ASCII)
    )
    try:
        return date.fromisoformat(value)
    except ValueError:
        raise TypeMismatchError from None


def to_boolean(value):
    require(isinstance(value, bool))
    return value


def nullable(converter, value):
    return None if value is None else converter(value)


def to_asset(value):
    require(isinstance(value, dict))
    field_converters = {"id": to_bigint, "zone": to_string}
    return {
        name: nullable(converter, value.get(name))
        for name, converter in field_converters.items()
    }


def to_tags(value):
    require(isinstance(value, list))
    return [nullable(to_string, tag) for tag in value]


def to_meta(value):
    require(isinstance(value, dict))
    return {key: nullable(to_string, entry) for key, entry in value.items()}


EVENT_CONVERTERS = {
    "asset_id": to_string,
    "event_type": to_string,
    "severity": to_string,
    "payload": to_string,
    "event_time": to_timestamp,
}
FINDING_CONVERTERS = {
    "finding_id": to_bigint,
    "score": to_score,
    "found_on": to_date,
    "urgent": to_boolean,
    "asset": to_asset,
    "tags": to_tags,
    "meta": to_meta,
}


def validate_value(value, columns=EVENT_CONVERTERS, ignore_unknown=False):
    if not isinstance(value, dict):
        return ValidationResult("not_object")
    unknown_fields = sorted(set(value) - set(columns))
    if unknown_fields and not ignore_unknown:
        return ValidationResult("unknown_field", None, unknown_fields, unknown_fields)
    row, mismatched_fields = {}, []
    for name, converter in columns.items():
        try:
            row[name] = nullable(converter, value.get(name))
        except TypeMismatchError:
            mismatched_fields.append(name)
    if mismatched_fields:
        return ValidationResult(
            "type_mismatch", None, sorted(mismatched_fields), unknown_fields
        )
    if "finding_id" in columns and row["finding_id"] is None:
        return ValidationResult(
            "missing_required", None, ["finding_id"], unknown_fields
        )
    return ValidationResult(None, row, [], unknown_fields)


def validate_content(
    content, columns=EVENT_CONVERTERS, limit=MAX_MESSAGE_BYTES, ignore_unknown=False
):
    if reason := get_screening_error(content, limit):
        return ValidationResult(reason)
    try:
        value = parse_strict_json(content)
    except ValueError:
        return ValidationResult("malformed_json")
    return validate_value(value, columns, ignore_unknown)


def event_values(validation):
    """Return the route, reason and five event column values as a tuple."""
    return (
        validation.route,
        validation.reason,
        *((validation.row or {}).get(name) for name in EVENT_CONVERTERS),
    )
