"""Expected rows for jobs that inspect record content. Each job has a function of the same name."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from datetime import UTC, timedelta
from decimal import Decimal

from tests.brute_force import formats, records
from tests.brute_force.records import (
    EVENT_CONVERTERS,
    FINDING_CONVERTERS,
    event_values,
    validate_content,
    byte_size,
    decode_content,
)

RECORD_ERROR_REASONS = (
    "malformed_json",
    "not_object",
    "unknown_field",
    "type_mismatch",
)
MICROSECOND = timedelta(microseconds=1)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def deduplicate(rows, *key):
    return list({tuple(row[name] for name in key): row for row in rows}.values())


def get_unique_messages(tables):
    return deduplicate(tables["messages"], "record_id", "attempt")


def get_first_attempts(tables):
    by_record = group_by(tables["messages"], lambda m: m["record_id"])
    return [min(rows, key=lambda m: m["attempt"]) for _, rows in by_record]


def get_attribute(message, name):
    return dict(message["attributes"] or []).get(name)


def fault(message):
    return validate_content(message["content"]).reason


def batches(tables, size):
    """Yield the stream ID, batch number and messages of each batch."""
    for stream_id, rows in group_by(
        get_unique_messages(tables), lambda m: m["stream_id"]
    ):
        rows.sort(key=lambda m: (m["arrived_at"], m["record_id"], m["attempt"]))
        for start in range(0, len(rows), size):
            yield stream_id, start // size, rows[start : start + size]


def get_valid_rows(tables):
    return [
        validation.row
        for m in tables["messages"]
        if not (validation := validate_content(m["content"])).reason
    ]


def digest(data):
    return None if data is None else hashlib.sha256(data).hexdigest()


def ingest_messages(tables):
    return [
        (
            m["record_id"],
            m["attempt"],
            m["stream_id"],
            byte_size(m["content"]),
            v.route,
            v.reason,
        )
        for m in tables["messages"]
        for v in [validate_content(m["content"])]
    ]


def append_security_events(tables):
    return [
        tuple(row.values())
        for row in tables["security_events"] + get_valid_rows(tables)
    ]


def landed_events_by_severity(tables):
    result = []
    for key, rows in group_by(
        get_valid_rows(tables), lambda r: (r["severity"], r["event_type"])
    ):
        event_times = [r["event_time"] for r in rows if r["event_time"]]
        asset_ids = {r["asset_id"] for r in rows} - {None}
        time_range = (min(event_times, default=None), max(event_times, default=None))
        result.append((*key, len(rows), len(asset_ids), *time_range))
    return result


def ingest_whole_batches(tables):
    result = []
    for stream_id, batch_no, rows in batches(tables, 100):
        is_rejected = any(fault(m) in RECORD_ERROR_REASONS for m in rows)
        for m in rows:
            reason = fault(m) or ("batch_rejected" if is_rejected else None)
            route = "failure" if reason else "success"
            result.append(
                (m["record_id"], m["attempt"], stream_id, batch_no, route, reason)
            )
    return result


def resolve_typed_settings(raw_settings):
    def parse_positive_int(text, default):
        if text is None:
            return default
        return (
            int(text)
            if re.fullmatch("[0-9]+", text) and 0 < int(text) < 2**31
            else None
        )

    def parse_quantity(text, default, units):
        if text is None:
            return default
        match = re.fullmatch(
            f"([0-9]{{1,9}}) ?({'|'.join(units)})", text, re.IGNORECASE | re.ASCII
        )
        return match and int(match[1]) * units[match[2].lower()]

    size_units = {"b": 1, "kb": 2**10, "mb": 2**20, "gb": 2**30}
    return {
        "batch_size": parse_positive_int(raw_settings["batch_size"], 100),
        "max_inflight": parse_positive_int(raw_settings["max_inflight"], 10_000),
        "ack_timeout": parse_quantity(
            raw_settings["ack_timeout"], 30_000, {"ms": 1, "sec": 1000, "min": 60_000}
        ),
        "max_size": parse_quantity(raw_settings["max_size"], 2**20, size_units),
        "target": (
            raw_settings["target"]
            if (raw_settings["target"] or "").strip(records.TRIM_CHARS)
            else None
        ),
    }


def check_settings(tables):
    result = []
    for raw_settings in tables["stream_settings"]:
        settings = resolve_typed_settings(raw_settings)
        invalid = sorted(name for name, value in settings.items() if value is None)
        result.append(
            (
                raw_settings["stream_id"],
                not invalid,
                invalid,
                *list(settings.values())[:4],
            )
        )
    return result


def ingest_by_settings(tables):
    settings_by_stream = {
        row["stream_id"]: resolve_typed_settings(row)
        for row in tables["stream_settings"]
    }
    result = []
    for m in tables["messages"]:
        ids = (m["record_id"], m["attempt"], m["stream_id"])
        settings = settings_by_stream.get(m["stream_id"])
        if settings is None or None in settings.values():
            result.append((*ids, None, "held", None))
        else:
            validation = validate_content(m["content"], limit=settings["max_size"])
            result.append(
                (*ids, settings["target"], validation.route, validation.reason)
            )
    return result


def make_outage_checker(tables):
    """Return a function that checks whether a stream is down at a given timestamp."""
    state_changes = [
        row for row in tables["delivery_log"] if row["kind"] in ("open", "down")
    ]
    changes_by_stream = dict(group_by(state_changes, lambda row: row["stream_id"]))

    def is_down(stream_id, timestamp):
        prior_changes = [
            row
            for row in changes_by_stream.get(stream_id, [])
            if row["logged_at"] <= timestamp
        ]
        latest = max(
            prior_changes, key=lambda row: (row["logged_at"], row["seq"]), default=None
        )
        return latest and latest["kind"] == "down"

    return is_down


def ingest_catalog_table(tables):
    return append_security_events(tables)


def retry_waiting_messages(tables):
    is_down = make_outage_checker(tables)
    log_by_stream = dict(group_by(tables["delivery_log"], lambda row: row["stream_id"]))
    pulls = {(pull["record_id"], pull["attempt"]): pull for pull in tables["pulls"]}

    def is_unconfirmed(pull):
        rows = log_by_stream.get(pull["stream_id"], [])
        sends = [
            r for r in rows if r["kind"] == "send" and r["batch_id"] == pull["batch_id"]
        ]
        send = min(sends, key=lambda row: row["seq"], default=None)
        if not send or send["offset_id"] is None:
            return not send
        join_key = (send["channel_id"], send["offset_id"])
        responses = [
            r
            for r in rows
            if r["kind"] in ("ack", "error") and r["channel_id"] is not None
        ]
        responses = [
            r for r in responses if (r["channel_id"], r["offset_id"]) == join_key
        ]
        first_response = min(
            responses, key=lambda row: (row["logged_at"], row["seq"]), default=None
        )
        if not first_response or first_response["logged_at"] - send[
            "logged_at"
        ] > timedelta(seconds=30):
            return True
        error_classes = [
            cause and cause["error_class"] for cause in first_response["causes"] or []
        ]
        root_cause = next(
            (name for name in error_classes if name != "CompletionException"), None
        )
        return (
            first_response["kind"] == "error" and root_cause != "NonRetriableException"
        )

    result = []
    for record_id, rows in group_by(tables["messages"], lambda m: m["record_id"]):
        m = max(rows, key=lambda row: row["attempt"])
        pull = pulls.get((record_id, m["attempt"]))
        was_down = pull and is_down(pull["stream_id"], pull["pulled_at"])
        if (
            was_down
            or pull
            and fault(m) not in ("oversize", "not_json")
            and is_unconfirmed(pull)
        ):
            retries = range(1, min(4, 5 - m["attempt"]) + 1)
            retry_times = {
                n: pull["pulled_at"] + timedelta(seconds=3 * n) for n in retries
            }
            retries_while_up = [
                n for n in retries if not is_down(pull["stream_id"], retry_times[n])
            ]
            exhausted = (len(retries), "failure", "retries_exhausted", *[None] * 5)
            outcome = (
                (retries_while_up[0], *event_values(validate_content(m["content"])))
                if retries_while_up
                else exhausted
            )
            result.append((record_id, m["attempt"], *outcome))
    return result


def ingest_with_retry_loop(tables):
    is_down = make_outage_checker(tables)
    result = []
    for m in get_first_attempts(tables):
        n_attempts, attempted_at = 1, m["arrived_at"]
        while n_attempts < 5 and is_down(m["stream_id"], attempted_at):
            n_attempts = n_attempts + 1
            attempted_at = attempted_at + timedelta(seconds=3)
        reason = (
            "retries_exhausted" if is_down(m["stream_id"], attempted_at) else fault(m)
        )
        result.append(
            (
                m["record_id"],
                n_attempts,
                attempted_at,
                "failure" if reason else "success",
                reason,
            )
        )
    return result


def merge_new_messages(tables):
    delivered_ids = {receipt["record_id"] for receipt in tables["receipts"]}
    row_counts = Counter(m["record_id"] for m in tables["messages"])
    return [
        (
            m["record_id"],
            m["attempt"],
            row_counts[m["record_id"]],
            (
                "already_delivered"
                if m["record_id"] in delivered_ids
                else fault(m) or "inserted"
            ),
        )
        for m in get_first_attempts(tables)
    ]


def write_dead_letters(tables):
    return [
        (
            m["record_id"],
            m["attempt"],
            m["stream_id"],
            reason,
            byte_size(m["content"]),
            digest(m["content"]),
            len(m["attributes"] or []),
        )
        for m in tables["messages"]
        if (reason := fault(m))
    ]


def write_audit_log(tables):
    return [
        (
            m["record_id"],
            m["attempt"],
            stream_id,
            batch_no,
            byte_size(m["content"]),
            get_attribute(m, "mime.type"),
            get_attribute(m, "producer"),
        )
        for stream_id, batch_no, rows in batches(tables, 100)
        for m in rows
        if not fault(m)
    ]


def ingest_all_sources(tables):
    contents_by_source = {
        "queue": [m["content"] for m in tables["messages"]],
        "topic": [record["record_value"] for record in tables["topic_records"]],
        "syslog": [
            formats.convert_syslog_line(s["line"], s["received_at"])[1]
            for s in tables["syslog_lines"]
        ],
    }
    counts = Counter(
        (source, validate_content(content).reason or "success")
        for source, messages in contents_by_source.items()
        for content in messages
    )
    return [(*key, n) for key, n in counts.items()]


def ingest_syslog(tables):
    return [
        (s["line_id"], converted, *event_values(validate_content(content)))
        for s in tables["syslog_lines"]
        for converted, content in [
            formats.convert_syslog_line(s["line"], s["received_at"])
        ]
    ]


def parse_syslog(tables):
    return [
        (s["line_id"], *formats.parse_syslog_fields(s["line"], s["received_at"]))
        for s in tables["syslog_lines"]
    ]


def ingest_scan_reports(tables):
    result = []
    for report in tables["scan_reports"]:
        if row := validate_content(report["content"], FINDING_CONVERTERS).row:
            asset, meta = row["asset"] or {}, row["meta"]
            keys = None if meta is None else sorted(meta)
            result.append(
                (
                    report["record_id"],
                    *list(row.values())[:4],
                    asset.get("id"),
                    asset.get("zone"),
                    row["tags"],
                    keys,
                    keys and [meta[key] for key in keys],
                )
            )
    return result


def schema_check_fields(tables):
    return [
        (report["record_id"], validation.reason, validation.bad_fields)
        for report in tables["scan_reports"]
        for validation in [validate_content(report["content"], FINDING_CONVERTERS)]
    ]


def ingest_array_messages(tables):
    result = []
    for m in get_unique_messages(tables):
        validations = [validate_content(m["content"])]
        if validations[0].reason == "not_object":
            validations = [
                records.validate_value(v)
                for v in records.parse_strict_json(m["content"])
            ] or validations
        for element_no, validation in enumerate(validations):
            result.append(
                (m["record_id"], m["attempt"], element_no, *event_values(validation))
            )
    return result


def ingest_ignoring_unknown_fields(tables):
    return [
        (m["record_id"], m["attempt"], validation.unknown, *validation.row.values())
        for m in get_unique_messages(tables)
        if not (
            validation := validate_content(m["content"], ignore_unknown=True)
        ).reason
    ]


def ingest_typed_rows(tables):
    return [
        tuple(
            (event | {"ts": event["ts"] and event["ts"].replace(tzinfo=UTC)}).values()
        )
        for event in tables["events"]
        if math.isfinite(event["value"] or 0)
        and byte_size(event["props"]) <= records.MAX_MESSAGE_BYTES
    ]


def decode_utf8(tables):
    result = []
    for m in get_unique_messages(tables):
        text = decode_content(m["content"])
        values = [None] * 3
        if text is not None:
            values = [text.encode() == m["content"], len(text), digest(text.encode())]
        result.append((m["record_id"], m["attempt"], *values))
    return result


def check_json_syntax(tables):
    accepted = [
        m for m in tables["messages"] if not records.get_screening_error(m["content"])
    ]
    return [
        (stream_id, len(rows), sum(fault(m) == "malformed_json" for m in rows))
        for stream_id, rows in group_by(accepted, lambda m: m["stream_id"])
    ]


def topic_to_messages(tables):
    result = []
    for record in tables["topic_records"]:
        topic_partition = f"{record['topic']}/{record['partition_no']}"
        headers = [
            h for h in record["headers"] or [] if h and h["header_key"] is not None
        ]
        values = {h["header_key"]: decode_content(h["header_value"]) for h in headers}
        keys = sorted(values)
        result.append(
            (
                f"{topic_partition}/{record['offset_no']}",
                topic_partition,
                record["produced_at"],
                1,
                record["record_value"],
                keys,
                [values[key] for key in keys],
            )
        )
    return result


def rows_to_messages(tables):
    result = []
    for event in tables["security_events"]:
        event_time = event["event_time"]
        iso_timestamp = (
            event_time
            and event_time.replace(tzinfo=None).isoformat(timespec="microseconds") + "Z"
        )
        text = formats.to_json(event | {"event_time": iso_timestamp})
        text = re.sub(
            r"\\(?:u(....)|.)", lambda m: f"\\u{m[1].upper()}" if m[1] else m[0], text
        )
        result.append((text, byte_size(text)))
    return result


def batch_size_collateral(tables):
    result = []
    for size in (10, 100, 500):
        for stream_id, stream_batches in group_by(
            batches(tables, size), lambda batch: batch[0]
        ):
            batch_reasons = [[fault(m) for m in rows] for _, _, rows in stream_batches]
            failed_batches = [
                batch
                for batch in batch_reasons
                if set(batch) & set(RECORD_ERROR_REASONS)
            ]
            n_valid_rejected = sum(batch.count(None) for batch in failed_batches)
            n_valid = sum(batch.count(None) for batch in batch_reasons)
            result.append(
                (
                    stream_id,
                    size,
                    len(stream_batches),
                    len(failed_batches),
                    n_valid_rejected,
                    n_valid - n_valid_rejected,
                )
            )
    return result


def poison_messages(tables):
    log = sorted(tables["delivery_log"], key=lambda row: row["seq"])
    log_by_stream = dict(group_by(log, lambda row: row["stream_id"]))
    messages_by_key = {(m["record_id"], m["attempt"]): m for m in tables["messages"]}

    def is_batch_rejected(stream_id, batch_id):
        rows = log_by_stream.get(stream_id, [])
        send = next(
            (r for r in rows if r["kind"] == "send" and r["batch_id"] == batch_id), None
        )
        join_key = send and (send["channel_id"], send["offset_id"])
        if not send or None in join_key:
            return False
        matching_rows = [
            row for row in rows if (row["channel_id"], row["offset_id"]) == join_key
        ]
        responses = [row for row in matching_rows if row["kind"] in ("ack", "error")]
        first_response = min(responses, key=lambda row: row["logged_at"], default=None)
        if not first_response or first_response["kind"] == "ack":
            return False
        error_classes = [
            cause and cause["error_class"] for cause in first_response["causes"] or []
        ]
        root_cause = next(
            (name for name in error_classes if name != "CompletionException"), None
        )
        return root_cause == "NonRetriableException"

    result = []
    for batch_key, pulls in group_by(
        tables["pulls"], lambda p: (p["stream_id"], p["batch_id"])
    ):
        if is_batch_rejected(*batch_key):
            keys = [(p["record_id"], p["attempt"]) for p in pulls]
            reasons = {
                key: fault(messages_by_key[key])
                for key in keys
                if key in messages_by_key
            }
            poison_reasons = {
                key: reason
                for key, reason in reasons.items()
                if reason in RECORD_ERROR_REASONS
            }
            n_valid = list(reasons.values()).count(None)
            result += [
                (*key, batch_key[1], r, n_valid, len(poison_reasons) == 1)
                for key, r in poison_reasons.items()
            ]
    return result


def most_frequent(counts):
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def reject_rates_by_producer(tables):
    def get_group_key(m):
        return (
            m["arrived_at"].date(),
            get_attribute(m, "producer"),
            get_attribute(m, "producer.version"),
        )

    result = []
    for key, rows in group_by(get_first_attempts(tables), get_group_key):
        reason_counts = Counter(filter(None, map(fault, rows)))
        n_failed = reason_counts.total()
        result.append(
            (
                *key,
                len(rows),
                n_failed,
                n_failed / len(rows),
                most_frequent(reason_counts),
            )
        )
    return result


def schema_drift_report(tables):
    unknown_fields = [
        (key, m)
        for m in get_first_attempts(tables)
        for key in validate_content(m["content"]).unknown
    ]
    result = []
    for key, pairs in group_by(unknown_fields, lambda pair: pair[0]):
        rows = sorted(
            (m for _, m in pairs), key=lambda m: (m["arrived_at"], m["record_id"])
        )
        evolved_schema = EVENT_CONVERTERS | {key: records.to_string}
        result.append(
            (
                key,
                len(rows),
                len({m["stream_id"] for m in rows}),
                sum(
                    not validate_content(m["content"], evolved_schema).reason
                    for m in rows
                ),
                rows[0]["arrived_at"],
                rows[-1]["arrived_at"],
                get_attribute(rows[0], "producer"),
            )
        )
    return result


def profile_record_fields(tables):
    json_types = {
        type(None): "null",
        bool: "boolean",
        int: "integer",
        Decimal: "number",
        str: "string",
        dict: "object",
        list: "array",
    }
    objects = [
        records.parse_strict_json(m["content"])
        for m in get_first_attempts(tables)
        if fault(m) in (None, "unknown_field", "type_mismatch")
    ]
    counts = defaultdict(Counter)
    for record in objects:
        for key, value in record.items():
            is_timestamp = isinstance(value, str) and records.parse_timestamp_parts(
                value
            )
            counts[key]["time" if is_timestamp else json_types[type(value)]] += 1
    return [
        (key, type_name, n, n / len(objects), type_name == dominant_type)
        for key, type_counts in counts.items()
        for dominant_type in [
            most_frequent(
                {
                    type_name: n
                    for type_name, n in type_counts.items()
                    if type_name != "null"
                }
            )
        ]
        for type_name, n in type_counts.items()
    ]


def event_time_lag(tables):
    def get_lag_bucket(lag_us):
        if lag_us is None:
            return "unknown"
        upper_bounds = {
            "ahead": 0,
            "under_minute": 60,
            "under_hour": 3600,
            "under_day": 86_400,
        }
        return next(
            (
                name
                for name, seconds in upper_bounds.items()
                if lag_us < seconds * 1_000_000
            ),
            "older",
        )

    events = []
    for m in get_first_attempts(tables):
        if row := validate_content(m["content"]).row:
            event_time = row["event_time"]
            lag_us = event_time and (m["arrived_at"] - event_time) // MICROSECOND
            events.append(
                (
                    m["arrived_at"].date(),
                    get_lag_bucket(lag_us),
                    lag_us,
                    event_time and event_time.date(),
                )
            )
    return [
        (
            *key,
            len(rows),
            None if key[1] == "unknown" else max(row[2] for row in rows),
            len({row[3] for row in rows} - {None}),
        )
        for key, rows in group_by(events, lambda event: event[:2])
    ]


def letters(tables):
    return deduplicate(tables["dead_letters"], "record_id")


def diagnosis(letter):
    return fault(letter) or "replayable"


def dead_letter_triage(tables):
    result = []
    for key, rows in group_by(
        letters(tables), lambda d: (d["failed_at"].date(), diagnosis(d))
    ):
        stream_counts = Counter(d["stream_id"] for d in rows)
        n_bytes = sum(byte_size(d["content"]) for d in rows)
        result.append(
            (*key, len(rows), n_bytes, len(stream_counts), most_frequent(stream_counts))
        )
    return result


def sample_dead_letters(tables):
    result = []
    for reason, rows in group_by(letters(tables), diagnosis):
        rows.sort(key=lambda d: digest(str(d["record_id"]).encode()))
        for rank, dead_letter in enumerate(rows[:20], 1):
            text = decode_content(dead_letter["content"])
            result.append(
                (dead_letter["record_id"], reason, rank, len(rows), text and text[:200])
            )
    return result


def replay_dead_letters(tables):
    added_columns = ("region", "trace_id")
    evolved_schema = EVENT_CONVERTERS | dict.fromkeys(added_columns, records.to_string)
    return [
        (
            d["record_id"],
            fault(d),
            replay_result.reason,
            replay_result.route,
            *map(row.get, added_columns),
        )
        for d in letters(tables)
        for replay_result in [validate_content(d["content"], evolved_schema)]
        for row in [replay_result.row or {}]
    ]
