"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicegate.functions.arithmetic import integer_divide

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Supported timestamp range (years 1 to 9999), in epoch seconds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

# Regex components of a timestamp string such as 2025-01-06T12:00:00.25+01:00.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def _floor_micros(timestamp: Column, interval_micros: int) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(interval_micros))


def floor_time(timestamp: Column, interval_micros: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned interval."""
    return F.timestamp_micros(_floor_micros(timestamp, interval_micros))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    days = integer_divide(_floor_micros(timestamp, MICROS_PER_DAY), MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_millis(timestamp: Column, millis: Column | int) -> Column:
    """Add ``millis`` milliseconds to ``timestamp``."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(millis).cast("long") * MICROS_PER_MILLI
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp string, assuming UTC if it has no offset. Return null if invalid."""
    # The appended Z acts as the default offset and is ignored if the string already has one.
    pattern = rf"\A({DATE_PATTERN}[T ]{TIME_PATTERN}{ZONE_OFFSET_PATTERN})Z?\z"
    return F.regexp_extract(F.concat(text, F.lit("Z")), pattern, 1).try_cast(
        "timestamp"
    )


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse a timestamp string with no offset as ``timestamp_ntz``. Return null for other input."""
    pattern = rf"\A{DATE_PATTERN}[T ]{TIME_PATTERN}\z"
    return F.regexp_extract(text, pattern, 0).try_cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date. Return null if invalid."""
    return F.regexp_extract(text, rf"\A{DATE_PATTERN}\z", 0).try_cast("date")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Return null outside the years 1 to 9999."""
    return F.when(
        seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        F.timestamp_seconds(seconds),
    )


def null_if_out_of_range(timestamp: Column) -> Column:
    """Replace timestamps outside the years 1 to 9999 with null."""
    return F.when(
        F.unix_seconds(timestamp).between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        timestamp,
    )
