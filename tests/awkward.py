"""Small edge-case tables. All data, including the corrupted text, is synthetic test data."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MAX_MESSAGE_BYTES = 1_048_576
START_TIME = datetime(2024, 12, 30, 23, 59, tzinfo=UTC)
HOT_LANE = 7
LANES = [HOT_LANE] * 6 + [-3, 0, 1, 2, 5_000_000_000, 12, 13]


def make_padded_message(size):
    return b'{"payload":"' + b"x" * (size - 14) + b'"}'


def event_at(value):
    return json.dumps({"asset_id": "timed", "event_time": value}).encode()


VALID_TIMES = [
    *[0, -1, -62_135_596_800, 253_402_300_799],
    "2024-12-31 23:59:59",
    "2024-02-29T00:00:00.000001Z",
    "2024-12-31T00:00:00.5",
    "2025-01-01T05:00:00+18:00",
    "2024-12-30T23:58:00-00:00",
    "1500-03-01T00:00:00Z",
    "0001-01-01T00:00:00Z",
    "9999-12-31T23:59:59.999999Z",
    "2025-03-09 02:30:00",
]
INVALID_TIMES = [
    *[
        1735603200.0,
        1735603200123,
        -62_135_596_801,
        10**30,
        True,
        [],
        {},
        "",
        "1735603200",
    ],
    "2024-12-31",
    "2023-02-29T00:00:00Z",
    "2024-12-31T24:00:00",
    "2024-12-31T23:59:60Z",
    "2024-12-31t00:00:00z",
    "2024-12-31T00:00:00.1234567Z",
    "2024-12-31T00:00:00+18:01",
    "2024-12-31T00:00:00+0100",
    "2024-12-31T00:00:00+01:60",
    "2024-12-31T00:00:00Z\n",
    "2024-12-31T00:00:00ZZ",
    " 2024-12-31T00:00:00",
    "0000-12-31T23:00:00-02:00",
    "0001-01-01T00:00:00+01:00",
    "9999-12-31T23:59:59-01:00",
    "٢٠٢٤-12-31T00:00:00Z",
]
VALID_MESSAGES = [
    b"{}",
    b'{"asset_id":"a","event_type":"login","severity":"low","payload":"p","event_time":1735603200}',
    b' \t\r\n{ "severity" : "HIGH" , "asset_id" : "a " }\r\n',
    b'{"asset_id":null,"event_type":"","event_time":null}',
    b'{"payload":{"z":[1,null,{"a":true}],"a":"\\"q\\""},"severity":3,"event_type":false}',
    b'{"payload":[],"severity":-1.25,"asset_id":123456789012345678901234567890}',
    b'{"payload":"\\u00e9\\ud83d\\ude00\\n\\u0000\\/","asset\\u005fid":"escaped key"}',
    b'{"payload":"bad \xff \xed\xa0\x80 \xf0\x9f\x98 \xc0\xaf bytes \xe2\x82"}',
    b'{"payload":"{\\"a\\":1,  \\"a\\":2}","asset_id":"\xef\xbf\xbd"}',
    *map(event_at, VALID_TIMES),
]
NOT_JSON = [
    *[
        None,
        b"",
        b" \n\t\x00",
        b"{",
        b"}",
        b"42",
        b'"{}"',
        b"null",
        b"<e/>",
        b" <a>1</a>\n",
    ],
    *[
        b"a,b\n1,2",
        b'{"a":1]',
        b"\xef\xbb\xbf{}",
        b"\xc2\xa0{}",
        b"{}\xe2\x80\xa8",
        b"{}\xff",
    ],
    b'{"payload":"cut',
]
MALFORMED_MESSAGES = [
    *[
        b"{oops}",
        b"{}{}",
        b"{}\n{}",
        b"{},{}",
        b"{}}",
        b"[1][2]",
        b"[1]],[[2]",
        b"{}],0,[{}",
    ],
    *[b"\x00{}", b"{}\x0c", b'{"a":1,}', b"{'a':1}", b"{/**/}", b"{\xff}", b"[,]"],
    *[b'{"a":NaN}', b'{"a":01}', b'{"a":1.}', b'{"a":+1}', b'{"payload":tru}'],
    *[b'{"payload":1,"payload":1}', b'{"payload":[{"k":1,"\\u006b":2}]}'],
    *[b'{"payload":"a\nb"}', b'{"payload":"\\x"}'],
]
SCHEMA_MISMATCHES = [
    *[
        b"[]",
        b"[{}]",
        b'[{"severity":"low"},null,7,"{}",[{}],{"x":1},{"event_time":true},{}]',
    ],
    *[b'{"Severity":"low"}', b'{"region":null}', b'{"region":"north","trace_id":77}'],
    b'{"a.b":1,"":2,"\xc3\xa9":3,"\xf0\x9f\x98\x80":4}',
    b'{"region":{"b":1,"a":2},"event_time":"soon"}',
    b'{"big":100000000000000000000,"bigger":1'
    + b"0" * 50
    + b',"whole":100000000000000000000.0}',
    b'{"whole":1e3,"big":2.0,"bigger":-1E400,"when":"0001-01-01T00:00:00+01:00"}',
    b'{"event_time":1e9}',
    *map(event_at, INVALID_TIMES),
]
INVALID_MESSAGES = NOT_JSON + MALFORMED_MESSAGES + SCHEMA_MISMATCHES
LARGE_MESSAGES = [
    make_padded_message(MAX_MESSAGE_BYTES),
    make_padded_message(MAX_MESSAGE_BYTES + 1),
    b"x" * (MAX_MESSAGE_BYTES + 1),
    b"{}" + b" " * (MAX_MESSAGE_BYTES - 1),
]

TEXTS = [None, "", "a", "A", "a ", 'q"\\/\x00\x1f\x7f\n é😀', '{"k":  1}']

ATTRIBUTES = [
    None,
    [],
    [("mime.type", None), ("producer", "")],
    [
        ("mime.type", "application/json"),
        ("producer", "edge"),
        ("producer.version", "1"),
    ],
    [("mime.type", " Application/JSON ; charset=utf-8"), ("producer", "Edge")],
    [("mime.type", "\tTEXT/XMLÉ;"), ("Producer", "edge"), ("producer.version", "2")],
]

REPORT_VALUES = {
    "score": [
        "0.005",
        "-0.005",
        "1.005e0",
        "9999.994",
        "9999.995",
        "7",
        "1e-9",
        "1e999",
        '"1"',
    ],
    "found_on": [
        '"2024-02-29"',
        '"2023-02-29"',
        '"2024-2-9"',
        '"0000-01-01"',
        '"0001-01-01"',
        "1",
    ],
    "urgent": ["false", "1", '"true"', "null"],
    "asset": [
        *[
            "{}",
            '{"id":null,"x":[]}',
            '{"id":2,"zone":{"a":1}}',
            '{"id":2.5}',
            '{"ID":"x"}',
        ],
        *["[]", '"{}"'],
    ],
    "tags": ["[]", '["b",null,"b",1,["x"]]', '"[]"', "{}"],
    "meta": ["{}", '{"b":null,"B":2,"😀":"x","￮":"y","":[]}', "[]"],
}
FINDING_IDS = ["null", "-0", 2**63 - 1, -(2**63), 2**63, "1.0", "1e2", '"1"', "true"]
REPORTS = [
    *[
        None,
        "",
        "[]",
        "{}",
        '{"finding_id":1,"finding_id":1}',
        '{"finding_id":1,"score":[]}',
    ],
    *(f'{{"finding_id":{value}}}' for value in FINDING_IDS),
    *(
        f'{{"finding_id":1,"{key}":{v}}}'
        for key, values in REPORT_VALUES.items()
        for v in values
    ),
    '{"score":"x","tags":1,"asset":{"id":"1"}}',
    '{"Score":1,"extra":null,"finding_id":"x"}',
]

RFC5424_TIMESTAMPS = ["2024-12-31T00:00:00", "2024-02-30T00:00:00Z", "now"]
RFC5424_SUFFIXES = ["[a]x", "[a", "-x", "[a\\]", "[]", ""]
RFC3164_TIMESTAMPS = [
    *["Dec 31 23:59:59", "Jan  1 00:00:01", "Jan 01 00:00:01", "Jul  2 12:00:00"],
    *["Feb 29 12:00:00", "Feb 30 12:00:00", "Jan  0 00:00:01", "Jan 1 00:00:01"],
    *["jan  1 00:00:01", "Jan  1 24:00:00", "Jan  1 00:00:60"],
]
RFC3164_SUFFIXES = ["a/b[12]: ", "a[]: x", "a[1x]: x", "a:x", "a:", "-:  x: y\r\n"]
SYSLOG_LINES = [
    *[None, "", "free text", '{"severity":"low"}', "<13>", "<13>1 -"],
    *["<0>1 - - - - - -", "<191>1 - - - - - - ", "<192>1 - - - - - - too high"],
    *["<13>2 - - - - - - x", "<13>1 - h  a p m - x", "<1234>1 - - - - - -"],
    "<007>1 2024-12-31T23:59:59.123456+01:00 h a p m - -",
    '<13>1 2024-12-31T00:00:00Z h a p m [a b="\\] [x\\\\"][c] two\nlines "quoted" \\ é😀\n',
    "<13>1 2024-12-31T00:00:00Z h\tx a p m [a] [b]",
    *(f"<13>1 {timestamp} h a p m - x" for timestamp in RFC5424_TIMESTAMPS),
    *(f"<13>1 2024-12-31T00:00:00Z h a p m {suffix}" for suffix in RFC5424_SUFFIXES),
    *(f"<13>{timestamp} h a: x" for timestamp in RFC3164_TIMESTAMPS),
    *(f"<13>Jan  1 00:00:01 - {suffix}" for suffix in RFC3164_SUFFIXES),
]
RECEIVED_AT = [
    START_TIME,
    START_TIME + timedelta(days=2),
    datetime(2025, 1, 1, tzinfo=UTC),
    datetime(2026, 7, 2, tzinfo=UTC),
]

CSV_HEADER = b"asset_id,event_type,severity,payload,event_time"
FILE_CONTENTS = {
    ".json": [
        *(
            content
            for content in VALID_MESSAGES + INVALID_MESSAGES
            if content is not None
        ),
        *LARGE_MESSAGES[:2],
    ],
    ".jsonl": [
        *[b"", b"\n", b"\r\n\r\n", b"{}", b'{"payload":"\xff"}\n\xfe'],
        b"\xef\xbb\xbf{}\n{}\r\n\n \n{}\r\r\n\r",
        b"\n".join(content for content in VALID_MESSAGES + INVALID_MESSAGES if content),
        b"\r\n".join(LARGE_MESSAGES[:2]) + b"\r\n",
    ],
    ".csv": [
        *[
            b"",
            CSV_HEADER,
            CSV_HEADER + b"\r\n",
            b"\n\n" + CSV_HEADER + b"\n\na,b,c,d,\n",
        ],
        CSV_HEADER
        + b'\r\n a ,"","x,""y""","l1\r\nl2\nl3\n\n",2024-12-31 00:00:00\n,,,,\r\n \n""\n',
        CSV_HEADER
        + b'\na,b,c,d\na,b,c,d,e,f\na,b,c,back\\,1735603200\n\xff,#,\\N,"\xef\xbf\xbf",',
        CSV_HEADER + b"\na,b,c," + b"x" * MAX_MESSAGE_BYTES + b",\n",
    ],
    ".xml": [
        *[
            b"",
            b"<events/>",
            b"<events><event>",
            b"<a/><b/>",
            b"<events><event/>&nope;</events>",
        ],
        b'<?xml version="1.0" encoding="ISO-8859-1"?><r><event><payload>\xe9</payload></event></r>',
        b'<?xml version="1.0" encoding="made-up"?><r/>',
        b'<r>text<other><event/></other><event id="1"/>'
        b'<event> <severity k="v"> a&amp;<![CDATA[<b>]]><!-- c -->&#233; </severity>'
        b" <payload>1</payload><payload/></event>"
        b"<event><Severity>x</Severity></event><event><region/></event>"
        b"<event><event_time>1735603200</event_time></event>"
        b"<event><event_time>2024-12-31T00:00:00Z</event_time></event></r>",
    ],
    ".JSON": [b"{}"],
    ".json.tmp": [b"{}"],
}

SETTINGS = [
    (HOT_LANE, "lake.events", "0100", "2147483647", "0ms", "200 B"),
    (0, " odd/../name é ", None, None, "2 MIN", "999999999 gb"),
    (1, "lake.events", None, None, None, None),
    (2, " \t", "1", "1", "1 sec", "1kb"),
    (-3, None, "", "0", "30", "1 MiB"),
    (12, "lake.other", None, None, None, "0 B"),
    (20, "lake.idle", None, None, None, None),
    (21, "t", "2147483648", "-1", "1  sec", "1000000000 B"),
    (22, "t", "1\n", " 1", "1 sec\n", "1 \u212aB"),
    (23, "t", "+1", "١", "1.5 sec", "1 ms"),
]

CAUSES = [
    None,
    [],
    [None],
    [("NonRetriableException", "field 12 of 3")],
    [
        ("CompletionException", "a"),
        ("CompletionException", None),
        ("NonRetriableException", "no"),
    ],
    [("CompletionException", "only wrappers"), ("CompletionException", "last 1")],
    [("IOException", "reset after 30 ms ٣"), ("NonRetriableException", "hidden")],
    [(None, None), ("NonRetriableException", "behind a null")],
    [("nonretriableexception", "")],
]

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
CAUSE_TYPE = pa.struct([("error_class", pa.string()), ("message", pa.string())])
HEADER_ENTRY_TYPE = pa.struct(
    [("header_key", pa.string()), ("header_value", pa.binary())]
)
COLUMN_TYPES = {
    "attempt": pa.int32(),
    "n_records": pa.int32(),
    "attributes": pa.map_(pa.string(), pa.string()),
    "causes": pa.list_(CAUSE_TYPE),
    "headers": pa.list_(HEADER_ENTRY_TYPE),
    "record_key": pa.binary(),
    "event_time": TIMESTAMP_TYPE,
    "ts": pa.timestamp("us"),
}


def _random_timestamp(rng):
    """Sample from a small set so ties, exact deadlines and day/year rollovers are common."""
    offset = timedelta(days=rng.choice([0, 0, 1, 3]), seconds=3 * rng.randrange(30))
    return START_TIME + offset + timedelta(microseconds=rng.choice([0, 0, 0, 1]))


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_messages_and_pulls(rng):
    contents = (
        VALID_MESSAGES * 2
        + INVALID_MESSAGES
        + LARGE_MESSAGES
        + rng.choices(VALID_MESSAGES, k=330)
    )
    rng.shuffle(contents)
    messages, pulls = [], []
    for record_id, content in enumerate(contents, -2):
        for attempt in rng.choice([[1], [1], [1], [2], [1, 2], [1, 3, 5], [4, 6]]):
            stream_id = rng.choice(LANES)
            if attempt > 1 and rng.random() < 0.3:
                content = rng.choice(VALID_MESSAGES + INVALID_MESSAGES)
            if stream_id == 13 and attempt > 1:
                stream_id = 12
            attributes = rng.choice(ATTRIBUTES)
            messages.append(
                (
                    record_id,
                    stream_id,
                    _random_timestamp(rng),
                    content,
                    attributes,
                    attempt,
                )
            )
            if rng.random() < 0.9:
                stream_id = stream_id if rng.random() < 0.95 else rng.choice(LANES)
                pulls.append(
                    (
                        record_id,
                        attempt,
                        rng.randrange(25),
                        stream_id,
                        _random_timestamp(rng),
                    )
                )
    pulls.append((10**9, 1, 1, HOT_LANE, START_TIME))
    return _with_duplicates(rng, messages), pulls


def _generate_log(rng):
    kinds = ["send"] * 5 + ["ack"] * 4 + ["error", "async_error", "trigger"] * 3
    kinds += ["open", "down", "down", "other"]
    rows, seq_by_stream = [], {}
    for _ in range(1500):
        stream_id = rng.choice(LANES[:-1])
        seq_by_stream[stream_id] = seq_by_stream.get(stream_id, -5) + rng.choice(
            [1, 1, 1, 2, 700, 10**10]
        )
        rows.append(
            (
                stream_id,
                seq_by_stream[stream_id],
                _random_timestamp(rng),
                rng.choice(kinds),
                rng.choice([None, *range(28)]),
                rng.choice([None, 1, 1, 1, 2, 3, 999]),
                rng.choice([None, *range(40 if stream_id == HOT_LANE else 8)]),
                rng.choice([None, 0, 1, 2, 5]),
                rng.choice([None, 0, 100, 100, 4096]),
                rng.choice(CAUSES),
            )
        )
    return _with_duplicates(rng, rows)


def _generate_channels(rng):
    parents = {1: None, 2: 1, 3: 1, 4: 4, 5: 6, 6: 5, 7: 6, 8: 999, 9: 8}
    parents |= {channel: channel - 1 for channel in range(10, 48)}
    inflight_limits = {1: 2, 2: 1}
    return [
        (c, rng.choice(LANES), parent, _random_timestamp(rng), inflight_limits.get(c))
        for c, parent in parents.items()
    ]


def _generate_topic_records(rng):
    duplicate_key_headers = [
        ("b", b"1"),
        ("B", b"\xff"),
        ("b", None),
        ("", b""),
        ("a", b"2"),
    ]
    headers = [None, [], [None, (None, b"x")], duplicate_key_headers]
    partition_offsets = {
        (
            rng.choice(["t", "t", "T", "a/b"]),
            rng.choice([0, 2**33]),
            rng.randrange(5, 90),
        )
        for _ in range(200)
    }
    records = [
        (
            *partition_offset,
            _random_timestamp(rng),
            None,
            rng.choice(VALID_MESSAGES + INVALID_MESSAGES),
            rng.choice(headers),
        )
        for partition_offset in sorted(partition_offsets)
    ]
    return _with_duplicates(rng, records)


def _generate_stored_events(rng):
    timestamps = [
        None,
        START_TIME,
        START_TIME + timedelta(microseconds=1),
        datetime(1, 1, 1, tzinfo=UTC),
    ]
    events = [(*rng.choices(TEXTS, k=4), rng.choice(timestamps)) for _ in range(60)]
    return _with_duplicates(rng, events + [(None,) * 5] * 2)


def _generate_typed_events(rng):
    values = [
        None,
        0.1,
        1e-320,
        1.7976931348623157e308,
        1 / 3,
        2e23,
        5.0,
        math.nan,
        -math.inf,
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(-30, 30) for _ in range(200)]
    events = [(0, None, None, None, None, "x" * (MAX_MESSAGE_BYTES + 1))]
    for n, value in enumerate(values):
        timestamp = rng.choice([None, _random_timestamp(rng)])
        user_id = rng.choice([None, -(2**63)])
        events.append(
            (n // 2, timestamp, user_id, rng.choice(TEXTS), value, rng.choice(TEXTS))
        )
    return events


def _with_row_numbers(rows, start=0):
    return [(n, *row) for n, row in enumerate(rows, start)]


def write_tables(output_dir: Path) -> None:
    rng = random.Random(11)
    messages, pulls = _generate_messages_and_pulls(rng)
    dead_letters = _with_row_numbers(
        (rng.choice(LANES), _random_timestamp(rng), c)
        for c in VALID_MESSAGES * 2 + INVALID_MESSAGES + LARGE_MESSAGES
    )
    receipts = [(rng.randrange(600), _random_timestamp(rng)) for _ in range(90)]
    lines = _with_row_numbers(
        (received_at, line) for line in SYSLOG_LINES for received_at in RECEIVED_AT
    )
    files = [
        (
            f"same name{extension}",
            _random_timestamp(rng) - timedelta(days=rng.choice([0, 400])),
            content,
        )
        for extension, contents in FILE_CONTENTS.items()
        for content in contents
    ]
    tables = {
        "messages": (
            "record_id stream_id arrived_at content attributes attempt",
            messages,
        ),
        "pulls": ("record_id attempt batch_id stream_id pulled_at", pulls),
        "delivery_log": (
            "stream_id seq logged_at kind batch_id channel_id offset_id n_records n_bytes causes",
            _generate_log(rng),
        ),
        "channels": (
            "channel_id stream_id recreated_from opened_at max_inflight",
            _generate_channels(rng),
        ),
        "stream_settings": (
            "stream_id target batch_size max_inflight ack_timeout max_size",
            SETTINGS,
        ),
        "security_events": (
            "asset_id event_type severity payload event_time",
            _generate_stored_events(rng),
        ),
        "dead_letters": (
            "record_id stream_id failed_at content",
            _with_duplicates(rng, dead_letters),
        ),
        "receipts": ("record_id delivered_at", receipts),
        "topic_records": (
            "topic partition_no offset_no produced_at record_key record_value headers",
            _generate_topic_records(rng),
        ),
        "syslog_lines": ("line_id received_at line", lines),
        "scan_reports": (
            "record_id arrived_at content",
            _with_row_numbers((START_TIME, c) for c in REPORTS),
        ),
        "drop_files": (
            "file_id file_name modified_at content",
            _with_row_numbers(files, start=-1),
        ),
        "events": (
            "event_id ts user_id event_type value props",
            _generate_typed_events(rng),
        ),
    }
    type_overrides = {("channels", "max_inflight"): pa.int32()}
    for name, (columns, rows) in tables.items():
        arrays = {
            column: pa.array(
                values, type_overrides.get((name, column), COLUMN_TYPES.get(column))
            )
            for column, values in zip(columns.split(), zip(*rows))
        }
        pq.write_table(pa.table(arrays), output_dir / f"{name}.parquet")
