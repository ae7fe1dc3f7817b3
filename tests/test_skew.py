"""Test that operators return correct results and keep partitions balanced under key skew."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from sluicegate.operators import ordered, redelivery
from sluicegate.operators.joins import lookup_join
from sluicegate.operators.lineage import channel_lineage
from sluicegate.operators.redelivery import deduplicate_messages
from sluicegate.plans import ingestion
from sluicegate.schemas import CHANNELS, MESSAGE_KEY
from tests.brute_force.jobs import group_by
from tests.support import NOON, assert_same_rows, make_messages_df, collect_rows


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def forward_fill(values):
    return list(
        accumulate(values, lambda last, value: last if value is None else value)
    )


@pytest.mark.parametrize("split", [False, True])
def test_running_aggregates_match_reference_implementation(spark, split):
    rng = random.Random(5)
    keys = ["hot"] * 4 + [None, "a", "b"]
    mostly_null = [None] * 150 + list(range(-9, 10))
    rows = [
        (rng.choice(keys), position, rng.choice(mostly_null)) for position in range(900)
    ]
    expected = []
    for _, group in group_by(rows, lambda row: row[0]):
        values = [row[2] for row in group]
        non_null_prefixes = [
            [v for v in values[: n + 1] if v is not None] for n in range(len(values))
        ]
        latest = forward_fill(values)
        expected += [
            (*row, n + 1, sum(prefix) if prefix else None, max(prefix, default=None))
            + (latest[n], latest[n - 1] if n else None, sum(non_null_prefixes[-1]))
            for n, (row, prefix) in enumerate(zip(group, non_null_prefixes))
        ]

    rng.shuffle(rows)
    value = F.col("value")
    aggregates = {
        "count": ordered.running_count(),
        "sum": ordered.running_sum(value),
        "max": ordered.running_max(value),
        "latest": ordered.last_non_null(value),
        "previous": ordered.previous_non_null(value),
        "total": ordered.total(value),
    }
    df = spark.createDataFrame(rows, "key string, position long, value long")
    result_df = ordered.with_running_aggregates(
        df, ["key"], ["position"], aggregates, split=split
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_hot_key_is_detected_and_split_despite_tied_timestamps(spark):
    df = spark.range(240_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) lane", "0 time", "id"
    )
    assert ordered.has_hot_key(df, "lane")
    assert not ordered.has_hot_key(df.filter("lane >= 0"), "lane")
    assert not ordered.has_hot_key(df.limit(0), "lane")

    aggregates = {"n": ordered.running_count()}
    numbered_df = ordered.with_running_aggregates(
        df, ["lane"], ["time", "id"], aggregates, split=True
    )
    partition_sizes_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("n").alias("rows")
    )
    assert partition_sizes_df.agg(F.max("rows")).first()[0] < 240_000 / 10
    assert numbered_df.filter("lane = -1 and n != id div 3 + 1").isEmpty()


def test_lookup_join_allows_aqe_skew_join_optimization(spark, configured):
    skewed_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "if(id % 2 = 0, 0, id) key", "md5(string(id))"
    )
    lookup_df = (
        spark.range(60_000)
        .groupBy(F.expr("id div 2 as key"))
        .agg(F.count("*").alias("n"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(skew_join_conf):
        assert "skew=true" in get_executed_plan(
            lookup_join(skewed_df, lookup_df, ["key"])
        )


def test_lookup_join_does_not_match_null_keys(spark):
    df = spark.createDataFrame([(1, None), (1, 2)], "a int, b int")
    lookup_df = spark.createDataFrame(
        [(1, None, "null"), (1, 2, "two")], "a int, b int, name string"
    )
    assert_same_rows(
        collect_rows(lookup_join(df, lookup_df, ["a", "b"])),
        [(1, None, None), (1, 2, "two")],
    )


def test_duplicates_are_dropped_before_shuffle(spark):
    plan = get_executed_plan(deduplicate_messages(make_messages_df(spark, [b"{}"])))
    assert "Partial" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("n_copies, n_shuffles", [(1, 1), (9, 2)])
def test_large_input_is_repartitioned_before_sort(
    spark, monkeypatch, n_copies, n_shuffles
):
    monkeypatch.setattr(redelivery, "TASK_ROWS", 4)
    messages_df = make_messages_df(spark, [b"{}"] * 40)
    duplicates_df = messages_df.filter("record_id = 0").selectExpr(
        "*", f"explode(sequence(1, {n_copies}))"
    )
    deduped_df = deduplicate_messages(
        redelivery.repartition_for_dedup(
            messages_df.union(duplicates_df.drop("col")), *MESSAGE_KEY
        )
    )
    plan = get_executed_plan(deduped_df).partition("Initial Plan")[0]
    assert (
        plan.count("Exchange") == n_shuffles
        and "Sort" not in plan.rpartition("Exchange")[2]
    )
    assert_same_rows(collect_rows(deduped_df), collect_rows(messages_df))


@pytest.mark.parametrize("n_copies, n_shuffles", [(1, 1), (9, 2)])
def test_duplicates_are_counted_and_dropped_in_one_pass(
    spark, monkeypatch, n_copies, n_shuffles
):
    monkeypatch.setattr(redelivery, "TASK_ROWS", 4)
    messages_df = make_messages_df(spark, [b"{}"] * 40)
    duplicates_df = messages_df.filter("record_id = 0").selectExpr(
        "*", f"explode(sequence(1, {n_copies}))"
    )
    repartitioned_df = redelivery.repartition_for_dedup(
        messages_df.union(duplicates_df.drop("col")), "record_id"
    )
    deduped_df = redelivery.first_attempts(repartitioned_df, count_as="n")
    plan = get_executed_plan(deduped_df).partition("Initial Plan")[0]
    assert plan.count("Exchange") == plan.count("Sort ") == n_shuffles
    assert "partial_count" in plan.split("Exchange")[-2]
    expected = [
        (*row, 1 if row[0] else 1 + n_copies) for row in collect_rows(messages_df)
    ]
    assert_same_rows(collect_rows(deduped_df), expected)


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_ignoring_unknown_fields,
        ingestion.ingest_array_messages,
    ],
    ids=lambda job: job.__name__,
)
def test_deduplication_uses_bounded_partition_sizes(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr(redelivery, "TASK_ROWS", 4, raising=False)
    messages_df = make_messages_df(spark, [b"{}"] * 80)
    messages_df.union(messages_df).coalesce(1).write.parquet(
        f"{tmp_path}/messages.parquet"
    )
    assert job(spark, str(tmp_path), f"{tmp_path}/output").count() == 80
    assert len(list(tmp_path.glob("output/target/commit_id=*/*.parquet"))) >= 20


def test_channel_lineage_resolves_long_chain_in_few_iterations(spark):
    length = 300
    chain = [(n, 1, n - 1 if n else None, NOON, None) for n in range(length)]
    lineage_df = channel_lineage(spark.createDataFrame(chain, CHANNELS))
    assert_same_rows(
        collect_rows(lineage_df), [(n, 0, NOON, n, True) for n in range(length)]
    )
    assert len({path.rpartition("/")[0] for path in lineage_df.inputFiles()}) <= 10
