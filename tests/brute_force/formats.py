"""Reference parsers for syslog lines and JSON, JSONL, CSV and XML files."""

import csv
import io
import json
import re
from datetime import UTC, datetime
from xml.etree import ElementTree

from tests.brute_force.records import (
    EVENT_CONVERTERS,
    ValidationResult,
    validate_content,
    decode_content,
    parse_timestamp_parts,
)

MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
RFC5424_PATTERN = re.compile(
    r"<(\d{1,3})>1 ([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) ([^ ]+) (-|(?:\[(?:\\.|[^\\\]])*\])+)(?: (.*))?",
    re.DOTALL | re.ASCII,
)
RFC3164_PATTERN = re.compile(
    r"<(\d{1,3})>(\w{3}) ([ \d]\d) (\d\d):(\d\d):(\d\d) ([^ ]+) ([^ :\[\]]+)(?:\[(\d+)\])?: (.*)",
    re.DOTALL | re.ASCII,
)
UNMATCHED_FIELDS = ("unmatched", *[None] * 9)


def _parse_rfc5424(match):
    raw_timestamp, *fields = (
        None if part == "-" else part for part in match.groups()[1:7]
    )
    logged_at = None
    if raw_timestamp is not None:
        parts = parse_timestamp_parts(raw_timestamp)
        if not parts or not re.search(r"(Z|[+-]\d\d:\d\d)\Z", raw_timestamp):
            return UNMATCHED_FIELDS
        logged_at = parts[0] - parts[1]
    return ("rfc5424", *divmod(int(match[1]), 8), logged_at, *fields, match[8])


def _parse_rfc3164(match, received_at):
    candidates = []
    for year in range(received_at.year - 1, received_at.year + 2):
        try:
            day_and_time = map(int, match.groups()[2:6])
            candidates.append(
                datetime(year, MONTHS.index(match[2]) + 1, *day_and_time, tzinfo=UTC)
            )
        except ValueError:
            continue
    if not candidates:
        return UNMATCHED_FIELDS
    logged_at = min(candidates, key=lambda candidate: abs(candidate - received_at))
    host, app, pid, message = match.groups()[6:]
    return (
        "rfc3164",
        *divmod(int(match[1]), 8),
        logged_at,
        host,
        app,
        pid,
        None,
        None,
        message,
    )


def parse_syslog_fields(line, received_at):
    """Parse a syslog line into a tuple of fields.

    The order is format, facility, level, logged_at, host, app, pid, msg_id, structured_data,
    message.
    """
    if (match := RFC5424_PATTERN.fullmatch(line or "")) and int(match[1]) <= 191:
        return _parse_rfc5424(match)
    if (match := RFC3164_PATTERN.fullmatch(line or "")) and int(match[1]) <= 191:
        return _parse_rfc3164(match, received_at)
    return UNMATCHED_FIELDS


def to_json(record):
    return json.dumps(record, ensure_ascii=False, separators=(",", ":"))


def convert_syslog_line(line, received_at):
    """Return ``(True, event JSON)`` if the line parses as syslog, otherwise ``(False, line)``."""
    syslog_format, _, level, logged_at, host, app, *_, message = parse_syslog_fields(
        line, received_at
    )
    if syslog_format == "unmatched":
        return False, line
    values = (host, app, str(level), message, logged_at and logged_at.isoformat())
    return True, to_json(dict(zip(EVENT_CONVERTERS, values)))


def split_numbered_lines(content):
    """Return the 1-based line number and bytes of each non-empty line."""
    return [(n, line) for n, line in enumerate(re.split(rb"\r?\n", content), 1) if line]


def csv_verdicts(content):
    csv.field_size_limit(2**30)
    records = [
        fields
        for fields in csv.reader(io.StringIO(decode_content(content), newline=""))
        if fields
    ]
    return [
        (
            validate_content(
                to_json(
                    {
                        name: value or None
                        for name, value in zip(EVENT_CONVERTERS, fields)
                    }
                )
            )
            if len(fields) == len(EVENT_CONVERTERS)
            else ValidationResult("bad_csv")
        )
        for fields in records[1:]
    ]


def xml_verdicts(content):
    try:
        root = ElementTree.fromstring(content)
    except (ElementTree.ParseError, LookupError):
        return [ValidationResult("bad_xml")]
    return [
        validate_content(to_json({child.tag: child.text or None for child in event}))
        for event in root.findall("event")
    ]


def split_lines_with_offsets(content):
    """Return the offset and bytes of each non-empty line."""
    return [
        (match.start(), match[0])
        for match in re.finditer(rb"(?:[^\r\n]|\r(?!\n))++", content)
    ]


def split_csv_records(content):
    """Return the offset and bytes of each CSV record, including the header."""
    record_pattern = rb'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))++'
    return [(match.start(), match[0]) for match in re.finditer(record_pattern, content)]


def split_xml_events(content):
    """Yield the offset and bytes of each event directly under the root of well-formed XML."""
    markup_pattern = (
        rb"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|<(/?)([^\s/>]+)[^>]*?(/?)>"
    )
    depth = 0
    for tag in (match for match in re.finditer(markup_pattern, content) if match[2]):
        if depth == 1:
            start = tag.start()
        depth += -1 if tag[1] else 0 if tag[3] else 1
        if depth == 1 and tag[2] == b"event":
            yield start, content[start : tag.end()]


def validate_file_messages(file_name, content):
    """Return the offset, bytes and validation result of each message in a file.

    Files with an unrecognized extension, such as incomplete uploads, produce no messages.
    """
    match file_name.rpartition(".")[2]:
        case "json":
            parts, results = [(0, content)], [validate_content(content)]
        case "jsonl":
            parts = split_lines_with_offsets(content)
            results = [validate_content(line) for _, line in parts]
        case "csv":
            parts, results = split_csv_records(content)[1:], csv_verdicts(content)
        case "xml":
            results = xml_verdicts(content)
            is_malformed = [result.reason for result in results] == ["bad_xml"]
            parts = [(0, content)] if is_malformed else split_xml_events(content)
        case _:
            parts = results = []
    return [(*part, result) for part, result in zip(parts, results, strict=True)]
