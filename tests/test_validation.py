import base64
import hashlib
import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from sluicegate import (
    IngestSettings,
    convert_to_json,
    explode_arrays,
    json_wellformed,
    schema_check,
    to_rows,
    validate,
)
from sluicegate.functions.long_strings import CHUNK_CHARS
from sluicegate.schemas import SECURITY_EVENTS
from tests.brute_force.records import validate_content
from tests.support import assert_same_rows, make_messages_df, collect_rows

FEW_LARGE_EXAMPLES = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**12), 10**12) | st.text(max_size=6),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=2), children),
    max_leaves=5,
)
RECORDS = st.dictionaries(
    st.sampled_from([*SECURITY_EVENTS.names, "other"]), JSON_VALUES
)
JSON_FRAGMENTS = [b"", b"{}", *(bytes([byte]) for byte in b'{}[],:"\\ \n0\xff')]


@st.composite
def damaged_records(draw):
    """Generate a JSON record with up to two bytes replaced by a possibly empty fragment."""
    encoded = json.dumps(draw(RECORDS), ensure_ascii=False).encode()
    start = draw(st.integers(0, len(encoded)))
    return (
        encoded[:start]
        + draw(st.sampled_from(JSON_FRAGMENTS))
        + encoded[start + draw(st.integers(0, 2)) :]
    )


def make_content_df(spark, contents):
    return spark.createDataFrame(
        list(enumerate(contents)), "record_id long, content string"
    )


def collect_validation_errors(spark, ddl_or_schema, contents):
    schema = (
        StructType.fromDDL(ddl_or_schema)
        if isinstance(ddl_or_schema, str)
        else ddl_or_schema
    )
    checked_df = schema_check(make_content_df(spark, contents), schema).orderBy(
        "record_id"
    )
    return collect_rows(checked_df.select("reason", "bad_fields"))


@FEW_LARGE_EXAMPLES
@given(st.lists(damaged_records(), min_size=60, max_size=120))
def test_rejection_reasons_match_reference_parser_on_corrupt_records(spark, contents):
    validated_df = validate(make_messages_df(spark, contents), SECURITY_EVENTS)
    assert_same_rows(
        collect_rows(validated_df.select("content", "reason", "bad_fields")),
        [
            (content, result.reason, result.bad_fields)
            for content in contents
            for result in [validate_content(content)]
        ],
    )


def test_wellformed_requires_exactly_one_json_value(spark):
    valid = ["{}", " [1, {}] ", '{"a":{"a":1}}', '"text"']
    invalid = [
        '{"a":1}{"a":2}',
        "{},{}",
        "{}]",
        '{"a":1},"x":{}',
        '{"a":[{"b":1,"b":1}]}',
        "",
        None,
    ]
    checked_df = json_wellformed(make_content_df(spark, valid + invalid)).select(
        "content", "wellformed"
    )
    assert_same_rows(
        collect_rows(checked_df),
        [(t, True) for t in valid] + [(t, False) for t in invalid],
    )


def test_all_supported_types_round_trip_through_json(spark):
    ddl = (
        "`a.b` string, tiny tinyint, small smallint, whole int, big bigint, single float, "
        "double double, money decimal(38,10), flag boolean, day date, moment timestamp, "
        "wall timestamp_ntz, bytes binary, grid array<array<int>>, "
        "nested map<string,struct<at:timestamp,tags:array<string>>>"
    )
    timestamp = datetime(2024, 2, 29, 23, 59, 59, 1, tzinfo=UTC)
    populated_row = (
        *['"\\\n😀', -128, 32767, -(2**31), 2**63 - 1, 0.1, 5e-324],
        *[
            Decimal("1234567890123456789012345678.0123456789"),
            False,
            date(1999, 12, 31),
            timestamp,
        ],
        *[
            timestamp.replace(tzinfo=None),
            b"\0\xff",
            [[1, None], None, []],
            {"k": (timestamp, ["x"])},
        ],
    )
    df = spark.createDataFrame([populated_row, (None,) * len(populated_row)], ddl)
    assert_same_rows(
        collect_rows(to_rows(convert_to_json(df), df.schema)), collect_rows(df)
    )


def test_each_invalid_utf8_sequence_becomes_one_replacement_character(spark):
    # Invalid UTF-8: a surrogate, truncated and overlong sequences, and an out-of-range code point.
    values = [
        b"\xed\xa0\x80",
        b"a\xe2\x82",
        b"\xc0\xaf",
        b"\xf4\x90\x80\x80",
        "é😀\ufffd".encode(),
    ]
    messages_df = make_messages_df(
        spark, [b'{"payload":"%s"}' % value for value in values]
    )
    parsed_df = to_rows(messages_df, SECURITY_EVENTS)
    expected = [(value.decode(errors="replace"),) for value in values]
    assert_same_rows(collect_rows(parsed_df.select("payload")), expected)


def test_mismatched_types_are_not_coerced(spark):
    ddl = "tiny tinyint, single float, wall timestamp_ntz, bytes binary, grid array<array<int>>"
    invalid_values = {
        "tiny": ["128", '"1"', "1.0", "true"],
        "single": ["1e39", '"NaN"'],
        "wall": ['"2024-01-01T00:00:00Z"', "0"],
        "bytes": ['"not base64!"', "1234"],
        "grid": ["[1]", '[["1"]]', "[[1],{}]"],
    }
    cases = [
        (name, f'{{"{name}":{value}}}')
        for name, values in invalid_values.items()
        for value in values
    ]
    assert collect_validation_errors(spark, ddl, [text for _, text in cases]) == [
        ("type_mismatch", [name]) for name, _ in cases
    ]


def test_arbitrary_precision_numbers_are_preserved(spark):
    long_number = "1234567890" * 110
    nested_json = '{"a":[1e400,"2e5 \\" 3e5",-0.5E-999],"b":1.5}'
    values = ["1e400", long_number[:45], long_number, f"-0.{long_number}", nested_json]
    contents = [f'{{"payload": {value} }}' for value in values]
    parsed_df = to_rows(make_content_df(spark, contents), SECURITY_EVENTS)
    assert_same_rows(
        collect_rows(parsed_df.select("payload")), [(value,) for value in values]
    )
    exploded_df = explode_arrays(make_content_df(spark, [f"[{nested_json},1e400]"]))
    assert_same_rows(
        collect_rows(exploded_df.select("content")), [(nested_json,), ("1e400",)]
    )


def test_decimals_are_rounded_from_the_exact_literal(spark):
    scores = {
        "1.00499999999999999999e0": "1.00",
        "1005E-3": "1.01",
        "1e-999999999": "0.00",
    }
    contents = [f'{{"score":{score}}}' for score in [*scores, "1e4", "1e999999999"]]
    parsed_df = to_rows(
        make_content_df(spark, contents), StructType.fromDDL("score decimal(6,2)")
    )
    assert_same_rows(
        collect_rows(parsed_df), [(Decimal(score),) for score in scores.values()]
    )


def test_malformed_json_with_long_numbers_is_rejected(spark):
    contents = [
        "{1e5:2}",
        '{"a":01e5}',
        '{"a":1e}',
        '{"a":1e5 2e5}',
        '{"a":+1e5}',
        '{"a":1,2e5}',
    ]
    assert collect_validation_errors(spark, "a string", contents) == [
        ("malformed_json", [])
    ] * len(contents)


def make_nested_json(value, levels=1100):
    return '{"k":[' * (levels // 2) + value + "]}" * (levels // 2)


def test_deeply_nested_values_and_long_keys_are_preserved(spark):
    key = "k😀\\n" * 20_000
    values = [
        make_nested_json('"a \\" ]} \\\\",1e400,{"b":null},[]'),
        "[" * 50_000 + "]" * 50_000,
        f'{{"{key}":[1,{{"{key}":2}}]}}',
        make_nested_json(f'{{"{key}":1,"{key}2":2}}'),
    ]
    contents = [f'{{"payload": {value}, "event_time": 0}}' for value in values]
    contents.append(f'{{"payload":{make_nested_json(" 1 ,\n 2")},"event_time":0}}')
    parsed_df = to_rows(make_content_df(spark, contents), SECURITY_EVENTS).filter(
        "event_time is not null"
    )
    expected = [(value,) for value in [*values, make_nested_json("1,2")]]
    assert_same_rows(collect_rows(parsed_df.select("payload")), expected)
    exploded_df = explode_arrays(make_content_df(spark, [f"[{values[0]},{values[2]}]"]))
    assert_same_rows(
        collect_rows(exploded_df.select("content")), [(values[0],), (values[2],)]
    )


def test_long_keys_are_validated_like_regular_keys(spark):
    key = "k" * 60_000
    contents = [
        f'{{"{key}":1}}',
        f'{{"{key}":1,"\\u006b{key[1:]}":2}}',
        f'{{"v":{make_nested_json("1")}}}',
    ]
    assert collect_validation_errors(spark, "v variant", contents) == [
        ("unknown_field", [key]),
        ("malformed_json", []),
        ("type_mismatch", ["v"]),
    ]
    map_df = make_content_df(spark, [f'{{"m":{{"{key}":1,"b":2}}}}'])
    assert to_rows(map_df, StructType.fromDDL("m map<string,int>")).first().m == {
        key: 1,
        "b": 2,
    }


@FEW_LARGE_EXAMPLES
@given(st.lists(damaged_records(), min_size=30, max_size=60))
def test_wellformed_check_is_independent_of_nesting_depth(spark, contents):
    fragments = [content.decode(errors="replace") for content in contents]
    fragments += [
        "1 2",
        "1[]",
        "[]1",
        "{[]:1}",
        '{"a":1,"a":2}',
        "[}",
        "]",
        "[",
        '"',
        "1,",
        "01",
    ]
    depths = (252, 254, 1100)
    deep_contents = [
        f"[{make_nested_json(text, levels)},{make_nested_json('0')}]"
        for text in fragments
        for levels in depths
    ]
    checked_df = json_wellformed(make_content_df(spark, deep_contents)).orderBy(
        "record_id"
    )
    shallow_results = [
        validate_content(f'{{"payload":{make_nested_json(text, 4)}}}'.encode())
        for text in fragments
    ]
    actual = [row.wellformed for row in checked_df.select("wellformed").collect()]
    assert actual == [
        result.reason is None for result in shallow_results for _ in depths
    ]


def make_long_string_messages(spark, templates, value):
    """Build one message per template, replacing every ``@`` with the Spark column ``value``."""
    content_col = F.replace("content", F.lit("@"), value)
    return (
        make_content_df(spark, templates).coalesce(1).withColumn("content", content_col)
    )


def test_string_exceeding_parser_size_limit_is_preserved(spark):
    # An escaped surrogate pair spans the first chunk boundary.
    prefix = "x" * (CHUNK_CHARS - 1) + '\\ud83d\\ude00\\"é'
    suffix = "y" * 20_000_000
    schema = StructType.fromDDL("own string, nested string, tags array<string>")
    templates = ['{"own":"@"}', '{"nested":{"a":["@",1e400]}}']
    templates += ['{"tags":["b","@"]}', '{"tags":"@"}']
    escaped_col = F.concat(F.lit(prefix), F.repeat(F.lit("y"), len(suffix)))
    messages_df = make_long_string_messages(spark, templates, escaped_col)
    validated_df = validate(messages_df, schema, IngestSettings(max_bytes=64 * 1024**2))
    parsed_col = F.coalesce("row.own", "row.nested", F.get("row.tags", 1))
    value = json.loads(f'"{prefix}"') + suffix
    nested_text = f'{{"a":[{json.dumps(value, ensure_ascii=False)},1e400]}}'
    digests = [
        hashlib.md5(text.encode()).hexdigest() for text in (value, nested_text, value)
    ]
    assert sorted(
        collect_rows(validated_df.select("record_id", "reason", F.md5(parsed_col)))
    ) == [
        *((n, None, digest) for n, digest in enumerate(digests)),
        (3, "type_mismatch", None),
    ]


def test_malformed_json_with_long_strings_is_rejected(spark):
    valid = ['{"@":1,"@x":2}']
    invalid = [
        '{"a":"@\\q"}',
        '{"a":"@\n"}',
        '{"a":"@}',
        '{"a":"@" "b"}',
        '{"@x":1,"@\\u0078":2}',
    ]
    messages_df = make_long_string_messages(
        spark, valid + invalid, F.repeat(F.lit("x"), 21_000_000)
    )
    results = sorted(
        collect_rows(json_wellformed(messages_df).select("record_id", "wellformed"))
    )
    assert [wellformed for _, wellformed in results] == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_long_binary_values_and_keys_are_restored(spark):
    n = 5_250_000
    schema = StructType.fromDDL("bytes binary, m map<string,int>")
    base64_col = F.repeat(F.lit(base64.b64encode(b"abc").decode()), n)
    messages_df = make_long_string_messages(
        spark, ['{"bytes":"@"}', '{"m":{"@":1}}', '{"@":1}'], base64_col
    )
    restored_col = F.coalesce(
        "row.bytes", F.get(F.map_keys("row.m"), 0), F.get("bad_fields", 0)
    )
    lengths_df = schema_check(messages_df, schema).select(
        "record_id", F.length(restored_col)
    )
    assert sorted(collect_rows(lengths_df)) == [(0, 3 * n), (1, 4 * n), (2, 4 * n)]


def test_required_values_are_enforced_at_any_depth(spark):
    owner_type = StructType([StructField("id", LongType(), nullable=False)])
    schema = StructType(
        [
            StructField("owner", owner_type),
            StructField("ids", ArrayType(LongType(), containsNull=False)),
        ]
    )
    contents = [
        "{}",
        '{"owner":{"id":1},"ids":[1]}',
        '{"owner":{}}',
        '{"owner":{},"ids":[null]}',
    ]
    assert collect_validation_errors(spark, schema, contents) == [
        (None, []),
        (None, []),
        ("missing_required", ["owner"]),
        ("missing_required", ["ids", "owner"]),
    ]


def test_variant_column_accepts_any_value(spark):
    parsed_df = to_rows(
        make_content_df(spark, ['{"v":{"a":[1]}}', '{"v":null}']),
        StructType.fromDDL("v variant"),
    )
    assert_same_rows(
        collect_rows(parsed_df.select(F.to_json("v"))), [('{"a":[1]}',), (None,)]
    )


def test_type_without_json_representation_fails_fast(spark):
    with pytest.raises(TypeError, match="map<int,string>"):
        schema_check(
            make_content_df(spark, ["{}"]), StructType.fromDDL("m map<int,string>")
        )


def test_explode_arrays_emits_one_message_per_element(spark):
    exploded_df = explode_arrays(
        make_content_df(spark, ['[{"a": 1}, "{}"]', "[]", '{"a": 1}', "[1][2]"])
    )
    assert_same_rows(
        collect_rows(
            exploded_df.select("record_id", "element_no", "content", "reason")
        ),
        [
            (0, 0, '{"a":1}', None),
            (0, 1, '"{}"', "not_object"),
            (1, 0, "[]", "not_object"),
            (2, 0, '{"a": 1}', None),
            (3, 0, "[1][2]", "malformed_json"),
        ],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_validation_is_independent_of_ansi_mode(spark, configured, ansi):
    contents = ["{}", "x", '{"event_time":"x"}', '{"event_time":1e99}', '{"x":1}']
    with configured({"spark.sql.ansi.enabled": ansi}):
        validated_df = validate(
            make_content_df(spark, contents), SECURITY_EVENTS
        ).orderBy("record_id")
        reasons = [row.reason for row in validated_df.select("reason").collect()]
    assert reasons == [
        None,
        "not_json",
        "type_mismatch",
        "type_mismatch",
        "unknown_field",
    ]


@pytest.mark.parametrize("options", [{}, {"split_arrays": True}], ids=str)
def test_validation_parses_once_without_shuffle_or_python_udfs(
    spark, awkward_dir, options
):
    messages_df = spark.read.parquet(f"{awkward_dir}/messages.parquet")
    parsed_df = to_rows(messages_df, SECURITY_EVENTS, IngestSettings(**options)).filter(
        "severity = 'low'"
    )
    plan = parsed_df._jdf.queryExecution().executedPlan().toString()
    # The second parseJson is a coalesce fallback, evaluated only for rows the first one rejects.
    (parse_node,) = [line for line in plan.splitlines() if "parseJson" in line]
    assert parse_node.count("parseJson") == 2
    assert parse_node.index("coalesce(") < parse_node.index("parseJson")
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<content:binary>" in plan
