import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicegate import (
    IngestSettings,
    from_kafka_records,
    ingest,
    read_csv_messages,
    read_messages,
    read_xml_messages,
    validate,
)
from sluicegate.operators.routing import with_route
from sluicegate.schemas import SECURITY_EVENTS
from sluicegate.sources import csv_files, direct, listing, records, xml_files
from tests.awkward import FILE_CONTENTS, MAX_MESSAGE_BYTES
from tests.brute_force import formats
from tests.brute_force.records import event_values
from tests.support import NOON, assert_same_rows, make_event_sink, collect_rows


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Shrink block and chunk sizes so the large-file read path splits files many times."""
    monkeypatch.setattr(records, "BLOCK_BYTES", 64)
    monkeypatch.setattr(direct, "CHUNK_BYTES", 25)


def write_files(folder, extension, contents):
    """Write files with URI and glob special characters in their paths. Return contents by path."""
    (folder / "a+b %41 [x]").mkdir()
    files = {
        folder / "a+b %41 [x]" / f"{{{n}}}*{extension}": c
        for n, c in enumerate(contents)
    }
    for path, content in files.items():
        path.write_bytes(content)
    (folder / f"unfinished{extension}.tmp").write_bytes(b"{}")
    return {f"file:{path}": content for path, content in files.items()}


def get_small_contents(extension):
    return [
        content
        for content in FILE_CONTENTS[extension]
        if len(content) < MAX_MESSAGE_BYTES
    ]


def collect_validation_results(messages):
    validated_df = validate(messages, SECURITY_EVENTS)
    return collect_rows(
        with_route(validated_df).select("path", "route", "reason", "row.*")
    )


def expected_validation_results(files, parser):
    return [
        (path, *event_values(v))
        for path, content in files.items()
        for v in parser(content)
    ]


def test_every_file_has_an_outcome_and_oversized_file_is_not_read(spark, tmp_path):
    (tmp_path / "in").mkdir()
    empty, valid, oversized = write_files(
        tmp_path / "in", ".json", [b"", b"{\n}\n", b'{"payload":"long"}']
    )
    sink = make_event_sink(spark, tmp_path)
    messages = read_messages(
        spark, str(tmp_path / "in"), "file", "*.json", max_bytes=10
    )
    ingest(messages, sink, IngestSettings(max_bytes=10))
    assert_same_rows(
        collect_rows(sink.outcomes().select("path", "size_bytes", "content", "reason")),
        [
            (empty, 0, b"", "not_json"),
            (valid, 4, None, None),
            (oversized, 18, None, "oversize"),
        ],
    )


@pytest.mark.parametrize(("unit", "limit"), [("file", 99), ("line", 99), ("line", 0)])
def test_reads_hidden_files_that_spark_skips(spark, tmp_path, unit, limit):
    names = [
        "a.json",
        "_b.json",
        ".c.json",
        "_late/d.json",
        "x/.y/e.json",
        "_k=v/f.json",
    ]
    for name in [*names, "_SUCCESS", "_temporary/0/g.json"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    messages = read_messages(
        spark, str(tmp_path), unit, "*.json", whole_file_bytes=limit
    )
    expected = [(f"file:{tmp_path}/{name}", name.encode()) for name in names]
    assert_same_rows(collect_rows(messages.select("path", "content")), expected)


@pytest.mark.parametrize("depth", [0, 3], ids=["flat", "below a chain of folders"])
def test_large_listing_is_distributed_across_tasks(spark, tmp_path, monkeypatch, depth):
    monkeypatch.setattr(listing, "TASK_ENTRIES", 110)
    folder = tmp_path.joinpath(*["only"] * depth)
    sizes = {
        folder / (f"{n % 7}/{n}.json" if depth else f"{n}.json"): n % 3
        for n in range(400)
    }
    for path, size in sizes.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"x" * size)
    result = listing.list_files(spark, str(tmp_path), "*.{json,xml}")
    expected = [(f"file:{path}", size) for path, size in sizes.items()]
    assert_same_rows(collect_rows(result.files.drop("modified_at")), expected)
    assert (result.n_files, result.n_bytes, result.largest) == (
        400,
        sum(sizes.values()),
        2,
    )
    files_per_task = result.files.groupBy(F.input_file_name()).count()
    assert max(count for _, count in collect_rows(files_per_task)) <= 200


def test_partitions_are_balanced_by_size_and_folder_is_listed_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "TASK_BYTES", 300_000)
    monkeypatch.setattr(listing, "OPENING_BYTES", 0)
    for n in range(60):
        (tmp_path / f"{n}.json").write_bytes(b" " * (100_000 if n < 8 else 5_000))
    messages = read_messages(spark, str(tmp_path))
    (tmp_path / "later.json").write_bytes(b"{}")
    partition_sizes = messages.groupBy(F.spark_partition_id()).agg(F.sum("size_bytes"))
    assert [size for _, size in collect_rows(partition_sizes)] == [265_000] * 4


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"a", b",", b'"', b"\n", b"\r"]), min_size=1, max_size=30
    ),
    st.booleans(),
    *[st.integers(1, 9)] * 3,
)
def test_records_are_independent_of_block_and_chunk_size(
    tmp_path_factory, tokens, is_csv, block_bytes, chunk_bytes, max_record_bytes
):
    content = b"".join(tokens)
    path = tmp_path_factory.getbasetemp() / "cut"
    path.write_bytes(content)
    file, actual, is_quoted, n_before = direct.stat_file(f"file:{path}"), [], False, 0
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(direct, "CHUNK_BYTES", chunk_bytes)
        for start in range(0, len(content), block_bytes):
            block = file | {
                "start": start,
                "end": min(start + block_bytes, len(content)),
            }
            block_with_state = block | {"is_quoted": is_quoted, "n_before": n_before}
            actual += direct.iter_rows(
                records._read_block_records(block_with_state, is_csv, max_record_bytes)
            )
            counts = records._count(block, is_csv)
            n_before += counts["n_if_quoted" if is_quoted else "n_if_unquoted"]
            is_quoted ^= counts["n_quotes"] % 2 == 1

    expected = []
    field_pattern = csv_files.FIELD_PATTERN.encode()
    reference_records = (
        formats.split_csv_records(content)
        if is_csv
        else formats.split_lines_with_offsets(content)
    )
    for n, (offset, record) in enumerate(reference_records, 1):
        is_within_limit = len(record) <= max_record_bytes
        terminated_record = record + b","
        has_field_count = (
            is_csv
            and not is_within_limit
            and re.fullmatch(b"(%s)+" % field_pattern, terminated_record)
        )
        n_fields = (
            len(re.findall(field_pattern, terminated_record))
            if has_field_count
            else None
        )
        record_no = n if is_csv else content.count(b"\n", 0, offset) + 1
        expected.append(
            (
                record_no,
                offset,
                len(record),
                record if is_within_limit else None,
                n_fields,
            )
        )
    assert [tuple(row.values())[2:] for row in actual] == expected


def test_empty_folder_returns_no_messages(spark, tmp_path):
    folder = str(tmp_path)
    assert read_messages(spark, folder, "file").isEmpty()
    assert read_messages(spark, folder, "line").isEmpty()
    assert read_csv_messages(spark, folder, ["a"]).isEmpty()
    assert read_xml_messages(spark, folder, "event").isEmpty()


@pytest.mark.parametrize(
    "whole_file_bytes", [MAX_MESSAGE_BYTES, 0], ids=["whole", "in blocks"]
)
def test_preserves_line_numbers_and_raw_bytes(
    spark, tiny_blocks, tmp_path, whole_file_bytes
):
    contents = [*get_small_contents(".jsonl"), b"\xef\xbb\xbf{}\n", b"a\r", b"\r\n\nb"]
    files = write_files(tmp_path, ".jsonl", contents)
    lines = read_messages(
        spark, str(tmp_path), "line", "*.jsonl", MAX_MESSAGE_BYTES, whole_file_bytes
    )
    actual = collect_rows(lines.select("path", "line_no", "content", "size_bytes"))
    expected = [
        (path, *line)
        for path in files
        for line in formats.split_numbered_lines(files[path])
    ]
    assert_same_rows(actual, [(*line, len(line[-1])) for line in expected])


@pytest.mark.parametrize(
    "whole_file_bytes", [MAX_MESSAGE_BYTES, 0], ids=["whole", "in blocks"]
)
def test_csv_records_match_standard_reader(
    spark, tiny_blocks, tmp_path, whole_file_bytes
):
    files = write_files(tmp_path, ".csv", get_small_contents(".csv"))
    columns = SECURITY_EVENTS.names
    messages = read_csv_messages(
        spark, str(tmp_path), columns, "*.csv", whole_file_bytes
    )
    assert_same_rows(
        collect_validation_results(messages),
        expected_validation_results(files, formats.csv_verdicts),
    )


def test_malformed_csv_quoting_produces_dead_letter(spark, tmp_path):
    (tmp_path / "cut.csv").write_bytes(b'a,b\n1,2\n3,"cut\nshort')
    messages = read_csv_messages(spark, str(tmp_path), ["a", "b"]).orderBy("record_no")
    assert collect_rows(messages.select("content", "reason")) == [
        (b'{"a":"1","b":"2"}', None),
        (b'3,"cut\nshort', "bad_csv"),
    ]


@pytest.mark.parametrize(
    "max_record_bytes", [50, MAX_MESSAGE_BYTES], ids=["by place", "whole"]
)
def test_csv_failure_reason_is_independent_of_max_record_bytes(
    spark, tmp_path, tiny_blocks, max_record_bytes
):
    lines = b'4,""5"",\n' * 20
    rows = [
        b"1,2\n",
        b'3,"%s"\n' % lines,
        b'3,"%s",6\n' % lines,
        b"7," + b"8" * 99 + b"\n",
    ]
    rows += [b'3,"%s"x\n' % lines, b'3,"stray\n' + lines]
    content = b"a,b\n" + b"".join(rows)
    (tmp_path / "large.csv").write_bytes(content)
    messages = read_csv_messages(
        spark, str(tmp_path), ["a", "b"], "*.csv", 0, max_record_bytes
    )
    validated_df = validate(
        messages, StructType.fromDDL("a string, b string"), IngestSettings(max_bytes=50)
    )
    columns = ("reason", "byte_offset", "source_bytes", F.isnull("content"))
    actual = collect_rows(validated_df.orderBy("record_no").select(*columns))
    assert [row[0] for row in actual] == [
        None,
        "oversize",
        "bad_csv",
        "oversize",
        "bad_csv",
        "bad_csv",
    ]
    # The final newline is inside the unclosed quote, so it is part of the record.
    expected_records = [*(row[:-1] for row in rows[:-1]), rows[-1]]
    source_slices = [
        (content[start : start + size], is_content_null)
        for _, start, size, is_content_null in actual
    ]
    assert source_slices == [
        (row, len(row) > max_record_bytes) for row in expected_records
    ]


@pytest.mark.parametrize(
    "whole_file_bytes", [8 * MAX_MESSAGE_BYTES, 0], ids=["whole", "in chunks"]
)
def test_xml_records_match_tree_parser(spark, tmp_path, monkeypatch, whole_file_bytes):
    monkeypatch.setattr(direct, "CHUNK_BYTES", 100)
    files = write_files(tmp_path, ".xml", FILE_CONTENTS[".xml"])
    messages = read_xml_messages(
        spark, str(tmp_path), "event", whole_file_bytes=whole_file_bytes
    )
    assert_same_rows(
        collect_validation_results(messages),
        expected_validation_results(files, formats.xml_verdicts),
    )
    malformed_rows = collect_rows(
        messages.filter("reason = 'bad_xml'").select("path", "content", "size_bytes")
    )
    for path, content, size in malformed_rows:
        assert size == len(files[path])
        assert content == (files[path] if size <= whole_file_bytes else None)


def test_xml_is_decoded_with_declared_encoding():
    document = '<?xml version="1.0" encoding="%s"?><r><e><a>東京</a></e></r>'
    for encoding in ("Shift_JIS", "EUC-JP", "UTF-16", "utf-8"):
        assert xml_files.parse_xml_records(
            (document % encoding).encode(encoding), "e"
        ) == [{"a": "東京"}]
    for encoding in ("ascii", "unknown", "hex"):
        assert xml_files.parse_xml_records((document % encoding).encode(), "e") is None


def test_xml_does_not_resolve_external_entities(tmp_path):
    # Dummy secret, used only by this test.
    (tmp_path / "secret").write_text("hunter2")
    document = f'<!DOCTYPE r [<!ENTITY x SYSTEM "file://{tmp_path}/secret">]><r><e><a>&x;</a></e></r>'
    assert "hunter2" not in str(xml_files.parse_xml_records(document.encode(), "e"))


def test_kafka_headers_are_optional(spark):
    ddl = (
        "value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    messages = from_kafka_records(
        spark.createDataFrame([(b"{}", "t", 3, 9, NOON)], ddl)
    )
    assert collect_rows(messages) == [("t/3/9", "t/3", NOON, b"{}", [], 1, "t", 3, 9)]
