"""Parse syslog lines in RFC 5424 and RFC 3164 formats."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicegate.functions import times
from sluicegate.functions.arithmetic import integer_divide
from sluicegate.functions.json_text import to_json_text
from sluicegate.operators.steps import Steps, apply_steps, pushdown_barrier
from sluicegate.sources.envelope import as_messages

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
MAX_PRIORITY = 191
LEVELS_PER_FACILITY = 8
UNMATCHED = "unmatched"

PRIORITY_PATTERN = r"\A<(\d{1,3})>"
STRUCTURED_DATA_PATTERN = r"(?:-|(?:\[(?:[^\]\\]++|\\.)*+\])++)"
# <PRI>1 TIME HOST APP PID MSGID DATA[ MESSAGE]
RFC_5424_PATTERN = (
    rf"(?s){PRIORITY_PATTERN}1 (?:-|{times.DATE_PATTERN}T{times.TIME_PATTERN}{times.ZONE_OFFSET_PATTERN})"
    rf"(?: [^ ]++){{4}} {STRUCTURED_DATA_PATTERN}(?= |\z)"
)
# <PRI>Mmm dd HH:mm:ss HOST APP[PID]: MESSAGE
RFC_3164_PATTERN = (
    rf"{PRIORITY_PATTERN}(?:{'|'.join(MONTHS)}) [ \d]\d \d\d:\d\d:[0-5]\d"
    r" [^ ]++ [^ :\[\]]++(?:\[\d++\])?: "
)

FIELDS = ("logged_at", "host", "app", "pid", "msg_id", "structured_data", "message")


def _candidate_timestamps(timestamp_text: Column, received_at: Column) -> Column:
    """Parse ``Mmm dd HH:mm:ss`` in the year of ``received_at`` and the years before and after."""
    month = F.array_position(
        F.lit(list(MONTHS)), F.substring(timestamp_text, 1, 3)
    ).cast("int")
    day_and_time = [
        F.substring(timestamp_text, start, 2).try_cast("int")
        for start in (5, 8, 11, 14)
    ]
    year = F.year(times.to_utc_date(received_at))
    return F.array(
        *(
            F.try_make_timestamp(year + n, month, *day_and_time, F.lit("UTC"))
            for n in (-1, 0, 1)
        )
    )


def _nearest_timestamp(candidates: Column, target: Column) -> Column:
    """Return the non-null timestamp nearest to ``target``, choosing the earlier one on a tie."""

    def with_distance(timestamp: Column) -> Column:
        distance = F.abs(times.micros_between(timestamp, target))
        return F.struct(distance.alias("distance"), timestamp.alias("moment"))

    return F.array_min(F.transform(F.array_compact(candidates), with_distance))[
        "moment"
    ]


def _null_if_nil(text: Column) -> Column:
    return F.nullif(text, F.lit("-"))


def _rfc5424_fields(tokens: Column, structured_data: Column) -> dict[str, Column]:
    return {
        "logged_at": times.parse_timestamp(tokens[1]),
        "host": _null_if_nil(tokens[2]),
        "app": _null_if_nil(tokens[3]),
        "pid": _null_if_nil(tokens[4]),
        "msg_id": _null_if_nil(tokens[5]),
        "structured_data": _null_if_nil(structured_data),
        "message": F.when(
            structured_data != tokens[6],
            F.substr(tokens[6], F.length(structured_data) + 2),
        ),
    }


def _rfc3164_fields(tokens: Column, candidate_timestamps: Column) -> dict[str, Column]:
    return {
        "logged_at": _nearest_timestamp(candidate_timestamps, F.col("received_at")),
        "host": tokens[0],
        "app": F.regexp_extract(tokens[1], r"\A[^:\[]++", 0),
        "pid": F.nullif(F.regexp_extract(tokens[1], r"\[(\d++)\]", 1), F.lit("")),
        "message": tokens[2],
    }


@cache
def _parse_steps() -> Steps:
    """Build the steps to detect the format, tokenize the header, and extract and validate fields."""
    line, log_format, tokens, priority = map(
        F.col, ("line", "format", "_words", "_priority")
    )
    is_rfc5424 = log_format == "rfc5424"
    is_rfc3164 = log_format == "rfc3164"
    body = F.substr(line, F.instr(line, ">") + 1)
    header = {
        "_priority": F.regexp_extract(line, PRIORITY_PATTERN, 1).try_cast("int"),
        # The last token holds everything after the header.
        "_words": F.when(is_rfc5424, F.split(body, " ", 7)).when(
            is_rfc3164, F.split(F.substr(body, F.lit(17)), " ", 3)
        ),
        "_stamp": F.when(is_rfc3164, F.substring(body, 1, 15)),
    }
    intermediate_cols = {
        "_data": F.when(
            is_rfc5424,
            F.regexp_extract(tokens[6], rf"(?s)\A{STRUCTURED_DATA_PATTERN}", 0),
        ),
        "_moments": F.when(
            is_rfc3164, _candidate_timestamps(F.col("_stamp"), F.col("received_at"))
        ),
    }
    rfc5424 = _rfc5424_fields(tokens, F.col("_data"))
    rfc3164 = _rfc3164_fields(tokens, F.col("_moments"))
    fields = {
        n: F.when(is_rfc5424, rfc5424[n]).when(is_rfc3164, rfc3164.get(n))
        for n in FIELDS
    }

    has_valid_time = F.col("logged_at").isNotNull() | (is_rfc5424 & (tokens[1] == "-"))
    is_valid = (priority <= MAX_PRIORITY) & has_valid_time
    output_cols = {
        "facility": integer_divide(priority, LEVELS_PER_FACILITY).cast("int"),
        "level": priority % LEVELS_PER_FACILITY,
        **{name: F.col(name) for name in FIELDS},
    }
    return (
        {
            "format": F.when(line.rlike(RFC_5424_PATTERN), "rfc5424").when(
                line.rlike(RFC_3164_PATTERN), "rfc3164"
            )
        },
        header,
        intermediate_cols,
        fields,
        {"format": F.when(is_valid, log_format).otherwise(UNMATCHED)},
        pushdown_barrier("format"),
        {
            name: F.when(log_format != UNMATCHED, value)
            for name, value in output_cols.items()
        },
    )


def parse_syslog(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding ``format``, ``facility``, ``level`` and the other syslog fields.

    A line that matches neither format, or has an invalid priority or date, is ``unmatched`` and has
    null fields. RFC 3164 timestamps have no year, so the one closest to ``received_at`` is inferred.
    """
    parsed = apply_steps(lines, _parse_steps())
    return parsed.drop("_priority", "_words", "_stamp", "_data", "_moments")


def from_syslog_lines(lines: DataFrame) -> DataFrame:
    """Build one message per line, with ``line_id`` and ``converted`` columns.

    Matching lines become JSON event records. Others pass through raw for downstream validation.
    """
    converted = F.col("format") != UNMATCHED
    record = F.expr(
        "struct(host as asset_id, app as event_type, string(level) as severity,"
        " message as payload, logged_at as event_time)"
    )
    return as_messages(
        parse_syslog(lines),
        "line_id",
        converted.alias("converted"),
        record_id=F.col("line_id"),
        stream_id=F.lit("syslog"),
        arrived_at=F.col("received_at"),
        content=F.when(converted, to_json_text(record)).otherwise(F.col("line")),
    )
