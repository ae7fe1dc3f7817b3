from sluicegate import decode_utf8, json_shape_gate, route, screen, size_guard
from sluicegate.operators.routing import RoutedMessages
from tests.support import assert_same_rows, make_messages_df, collect_rows

JSON_SHAPED = [
    '{"id": "x"}',
    "[4, 5]",
    '  { "a": false } \n',
    '{"a": {"b": [0]}}',
    "{oops}",
    "\0{}\x1f",
]
NOT_JSON_SHAPED = [
    *[
        None,
        "",
        " \n\t ",
        "<a><b>1</b></a>",
        "id,level\n1,low",
        "some words",
        '{"id": "x"]',
    ],
    *["{", "42", "﻿{}", " {}", "{} "],
]


def test_json_shape_gate_checks_only_outer_brackets(spark):
    expected = [(text, True) for text in JSON_SHAPED] + [
        (text, False) for text in NOT_JSON_SHAPED
    ]
    df = spark.createDataFrame([(text,) for text, _ in expected], "content string")
    assert_same_rows(collect_rows(json_shape_gate(df)), expected)


def test_size_limit_counts_bytes_and_is_inclusive(spark):
    df = spark.createDataFrame(
        [("abc",), ("abé",), ("abcé",), (None,)], "content string"
    )
    assert_same_rows(
        collect_rows(size_guard(df, 4)),
        [("abc", 3, False), ("abé", 4, False), ("abcé", 5, True), (None, 0, False)],
    )


def test_screen_splits_messages_without_modifying_content(spark):
    accepted, rejected = screen(
        make_messages_df(spark, [b" {} ", b"{}   ", b"large", b"no", None]), 4
    )
    assert collect_rows(accepted.select("content", "reason")) == [(b" {} ", None)]
    assert_same_rows(
        collect_rows(rejected.select("content", "reason")),
        [
            (b"{}   ", "oversize"),
            (b"large", "oversize"),
            (b"no", "not_json"),
            (None, "not_json"),
        ],
    )


def test_decoding_replaces_each_maximal_ill_formed_sequence(spark):
    # Synthetic invalid UTF-8: a surrogate, a truncated sequence and an overlong encoding.
    contents = [b"\xed\xa0\x80", b"a\xf0\x9f\x98", b"\xc0\xaf", "�".encode(), b"", None]
    decoded = decode_utf8(make_messages_df(spark, contents)).orderBy("record_id")
    assert collect_rows(decoded.select("text", "valid_utf8")) == [
        ("�" * 3, False),
        ("a�", False),
        ("�" * 2, False),
        ("�", True),
        ("", True),
        (None, None),
    ]


def test_routes_each_message_to_success_failure_or_retry(spark):
    reasons = [
        None,
        "oversize",
        "non_retriable",
        "transient",
        "ack_timeout",
        "sink_unavailable",
    ]
    routes = route(
        spark.createDataFrame([(reason,) for reason in reasons], "reason string")
    )
    assert RoutedMessages._fields == ("success", "failure", "retry")
    assert [[row.reason for row in route_df.collect()] for route_df in routes] == [
        reasons[:1],
        reasons[1:3],
        reasons[3:],
    ]
