"""Test the summary of ingested events. All events and asset IDs are synthetic."""

import hashlib
import json
from datetime import UTC, datetime

from sluicegate.plans.ingestion import landed_events_by_severity
from tests.support import assert_same_rows, make_messages_df, collect_rows


def summarize_logins(spark, folder, events):
    """Ingest one login per (severity, asset) pair, one second apart, and return the summary."""
    records = (
        {
            "severity": severity,
            "event_type": "login",
            "asset_id": asset,
            "event_time": second,
        }
        for second, (severity, asset) in enumerate(events)
    )
    messages = make_messages_df(
        spark, [json.dumps(record).encode() for record in records]
    )
    messages.write.parquet(f"{folder}/messages.parquet")
    return landed_events_by_severity(spark, str(folder), f"{folder}/output")


def timestamp_at(epoch_seconds):
    return datetime.fromtimestamp(epoch_seconds, UTC)


def raw_bytes_shuffled(plan):
    size_metric = plan.metrics().get("dataSize")
    children = plan.children()
    child_bytes = sum(
        raw_bytes_shuffled(children.apply(n)) for n in range(children.size())
    )
    return child_bytes + (size_metric.get().value() if size_metric.isDefined() else 0)


def test_long_asset_ids_do_not_inflate_aggregation_state(spark, tmp_path, configured):
    events = [("high", "x" * 100_000 + str(n % 16)) for n in range(32)]
    with configured({"spark.sql.adaptive.enabled": "false"}):
        summary = summarize_logins(spark, tmp_path, events)
        assert [(row.n_events, row.n_assets) for row in summary.collect()] == [(32, 16)]
    # Each task shuffles the contents of its hash table, so shuffle size reflects state size.
    assert 0 < raw_bytes_shuffled(summary._jdf.queryExecution().executedPlan()) < 10_000


def test_counts_distinct_asset_ids_of_any_length(spark, tmp_path):
    long_id = "x" * 1000
    assets = ["", " ", "a", "A", "é" * 31, "é" * 32, "x" * 63, "x" * 64, "x" * 65]
    assets += [
        long_id,
        long_id + " ",
        long_id.upper(),
        hashlib.sha256(long_id.encode()).hexdigest(),
    ]
    events = [("high", asset) for asset in [*assets, None] * 2] + [
        (None, long_id),
        ("", None),
    ]
    expected = [
        ("high", "login", 28, 13, timestamp_at(0), timestamp_at(27)),
        (None, "login", 1, 1, timestamp_at(28), timestamp_at(28)),
        ("", "login", 1, 0, timestamp_at(29), timestamp_at(29)),
    ]
    assert_same_rows(collect_rows(summarize_logins(spark, tmp_path, events)), expected)
