"""Test approximate jobs: estimates against exact values, clusters against known defects."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from sluicegate.operators.damage import label_defects
from sluicegate.operators.latency import fit_ack_latency
from sluicegate.plans import producers, repairs, tuning
from sluicegate.plans.sql import with_sql_definitions
from sluicegate.schemas import DELIVERY_LOG, SECURITY_EVENTS
from tests.brute_force.jobs import (
    get_attribute,
    fault,
    group_by,
    letters,
    get_valid_rows,
)
from tests.brute_force.records import byte_size
from tests.support import NOON, Tables, make_messages_df, collect_rows, run_sql


def assert_within_rank_tolerance(estimates, percentiles, values, tolerance):
    values, n = sorted(values), len(values)
    for estimate, p in zip(estimates, percentiles, strict=True):
        low = math.floor((p - tolerance) * n)
        high = math.ceil((p + tolerance) * n)
        assert values[max(low, 1) - 1] <= estimate <= values[min(high, n) - 1]


def query_acked_sends(data_dir):
    query = "SELECT logged_at, ack_us, n_records, n_bytes FROM sends WHERE ack_us IS NOT NULL"
    return run_sql(with_sql_definitions(query), data_dir)[1]


def test_ack_percentiles_are_within_rank_tolerance(spark, data_dir):
    sends_by_day = dict(
        group_by(query_acked_sends(data_dir), lambda send: send[0].date())
    )
    result = collect_rows(tuning.approx_ack_latency(spark, data_dir))
    assert {row[:2] for row in result} == {
        (day, len(sends)) for day, sends in sends_by_day.items()
    }
    for day, _, *estimates in result:
        assert_within_rank_tolerance(
            estimates, (0.5, 0.95, 0.99), [send[1] for send in sends_by_day[day]], 0.002
        )


def test_size_percentiles_are_within_rank_tolerance(spark, data_dir):
    groups = group_by(
        Tables(data_dir)["messages"], lambda m: get_attribute(m, "producer")
    )
    sizes = {
        producer: [byte_size(m["content"]) for m in rows] for producer, rows in groups
    }
    result = collect_rows(tuning.approx_message_sizes(spark, data_dir))
    assert {row[:3] for row in result} == {
        (p, len(s), max(s)) for p, s in sizes.items()
    }
    for producer, _, _, *estimates in result:
        assert_within_rank_tolerance(
            estimates, (0.5, 0.99, 0.999), sizes[producer], 0.0005
        )


def test_distinct_counts_are_within_three_percent(spark, data_dir):
    messages_by_day = dict(
        group_by(Tables(data_dir)["messages"], lambda m: m["arrived_at"].date())
    )
    result = sorted(collect_rows(producers.approx_distinct_records(spark, data_dir)))
    assert [row[:2] for row in result] == sorted(
        (day, len(rows)) for day, rows in messages_by_day.items()
    )
    seen = set()
    for day, _, daily_count, cumulative_count in result:
        ids = {m["record_id"] for m in messages_by_day[day]}
        seen |= ids
        assert (daily_count, cumulative_count) == pytest.approx(
            (len(ids), len(seen)), rel=0.03, abs=2
        )


def test_frequent_assets_includes_heavy_hitters_and_excludes_rare_assets(
    spark, data_dir
):
    counts = Counter(row["asset_id"] for row in get_valid_rows(Tables(data_dir)))
    del counts[None]
    total = counts.total()
    result = collect_rows(producers.frequent_assets(spark, data_dir))
    assert {asset for asset, n in counts.items() if n >= 0.01 * total} <= {
        row[0] for row in result
    }
    for asset, estimate, n_total in result:
        assert n_total == total and counts[asset] >= 0.005 * total
        assert abs(estimate - counts[asset]) <= 0.005 * total


def test_latency_model_matches_least_squares_fit(spark, data_dir):
    sends = [
        s
        for s in query_acked_sends(data_dir)
        if 0 < s[1] <= 30_000_000 and None not in s
    ]
    features = np.array(
        [(1, n_records, n_bytes / 1024) for *_, n_records, n_bytes in sends]
    )
    log_latencies = np.log([send[1] / 1000 for send in sends])
    weights = np.linalg.lstsq(features, log_latencies)[0]
    rmse = np.sqrt(np.mean((features @ weights - log_latencies) ** 2))
    (fitted,) = collect_rows(tuning.ack_latency_model(spark, data_dir))
    assert fitted == pytest.approx((len(sends), *weights, rmse), rel=1e-7)


@pytest.mark.parametrize(
    "batches",
    [
        [],
        [(3, 500)],
        [(1, 100), (2, 200), (7, 700)],
        [(4, 100), (4, 900)],
        [(1, 64), (9, 64)],
    ],
    ids=[
        "no sends",
        "one send",
        "bytes follow records",
        "equal records",
        "equal bytes",
    ],
)
def test_latency_model_handles_rank_deficient_input(spark, batches):
    latencies_ms = [2 ** (n + b / 100) for n, b in batches]
    rows = []
    for offset, ((n, b), latency_ms) in enumerate(zip(batches, latencies_ms)):
        acked_at = NOON + timedelta(milliseconds=latency_ms)
        rows.append((1, 2 * offset, NOON, "send", offset, 1, offset, n, b, None))
        rows.append(
            (1, 2 * offset + 1, acked_at, "ack", offset, 1, offset, None, None, None)
        )
    fit = fit_ack_latency(spark.createDataFrame(rows, DELIVERY_LOG)).first()
    if not batches:
        assert tuple(fit) == (0, None, None, None, None)
        return
    predicted = [
        fit.intercept + fit.per_record * n + fit.per_kb * b / 1024 for n, b in batches
    ]
    assert predicted == pytest.approx(np.log(latencies_ms), abs=1e-3)
    assert fit.rmse == pytest.approx(0, abs=1e-3)


# Synthetic payloads, with several distinct examples of each defect type.
CONTENTS_BY_DEFECT = {
    "none": [b"{}", b'{"severity":"low"}'],
    "empty": [None, b" \n"],
    "byte_order_mark": [b"\xef\xbb\xbf{}", b"\xef\xbb\xbf[1]"],
    "unicode_padding": [b"\xc2\xa0{}", b"{} \xe2\x80\xa8"],
    "wrong_closing_bracket": [b'{"a":1]', b"[1}"],
    "cut_short": [b'{"a":1', b'{"payload":"{\\"a\\":1}'],
    "xml": [b"<a/>", b"<?xml?>\n<b>1</b>"],
    "gzip": [b"\x1f\x8b\x08\x00", b"\x1f\x8b\x08a,b,c"],
    "binary": [b"\x00\x01x", b"\xff\xfe{"],
    "csv": [b"a,b,c", b"1,two words,3,4"],
    "plain_text": [b"agent restarted", b"well, it stopped, again"],
    "single_quotes": [b"{'a':1}", b"{\"a\":'b'}"],
    "unquoted_keys": [b"{a:1}", b'{"a":1, b_c :2}'],
    "trailing_comma": [b'{"a":1,}', b'{"a":[1, ]}'],
    "non_finite_number": [b'{"a":NaN}', b'{"a":-Infinity}'],
    "leading_zero": [b'{"a":007}', b"[1, -01]"],
    "missing_separator": [b'{"a":"b" "c":1}', b'{"a" 1}'],
    "repeated_nested_key": [b'{"a":{"b":1,"b":2}}', b'{"a":[{"c":1,"c":1}]}'],
    "several_values": [b"{}{}", b"[1]\n[2]", b'{"a":1},{"a":2}'],
    "repeated_key": [b'{"a":",}","a":2}', b'{"b":1,"c":2,"b":1}'],
    "unbalanced_brackets": [b'{"a":{"b":1}', b"{}}"],
    "bad_escape": [b'{"a":"\\x"}', b'{"a":"\\n\\u12"}'],
    "control_character": [b"{}\x00", b'{"a":"two\nlines"}'],
    "array": [b"[{}]", b"[1,2]"],
    "region, trace": [b'{"trace":1,"region":2}', b'{"region":null,"trace":"x"}'],
    'event_time="99.99.9999"': [
        b'{"event_time":"24.12.2024"}',
        b'{"event_time":"01.01.1999"}',
    ],
    'event_time="a"': [b'{"event_time":"just now"}', b'{"event_time":"unknown"}'],
    "event_time=9999999999999": [
        b'{"event_time":1735603200123}',
        b'{"event_time":1700000000000}',
    ],
}


def test_dead_letters_with_same_defect_get_same_label(spark):
    expected = [
        (content, defect)
        for defect, contents in CONTENTS_BY_DEFECT.items()
        for content in contents
    ]
    labeled_df = label_defects(
        make_messages_df(spark, [content for content, _ in expected]), SECURITY_EVENTS
    )
    assert (
        collect_rows(labeled_df.orderBy("record_id").select("content", "damage"))
        == expected
    )


def test_clusters_cover_each_dead_letter_exactly_once(spark, data_dir):
    diagnoses = {
        d["record_id"]: fault(d) or "replayable" for d in letters(Tables(data_dir))
    }
    counts_by_diagnosis = Counter()
    for cluster in repairs.cluster_dead_letters(spark, data_dir).collect():
        assert cluster.damage is not None
        assert diagnoses[cluster.example_record_id] == cluster.diagnosis
        counts_by_diagnosis[cluster.diagnosis] += cluster.n_letters
    assert counts_by_diagnosis == Counter(diagnoses.values())
