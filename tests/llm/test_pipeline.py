"""End-to-end tests for the corpus pipeline. The toxic terms are made up."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sluicegate.llm.sharding import SlotMap
from sluicegate.session import materialize
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows

LEAKED_TEXT = generate_text("benchmark", 40)
TOXIC = set(range(0, 200, 5))
COPIES = {301, 302}
LEAKING = {303}


@pytest.fixture
def data_dir(tmp_path):
    labels = {"doc_id": range(150), "toxic": [int(n in TOXIC) for n in range(150)]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [LEAKED_TEXT]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, data_dir):
    rows = [
        (n, generate_text(n, 90) + " wombrat quackwit" * (n in TOXIC), f"s{n % 3}")
        for n in range(200)
    ]
    rows += [
        (301, rows[1][1]),
        (302, replace_random_words(rows[2][1], 1, 0)),
        (303, f"{generate_text(303, 70)} {LEAKED_TEXT}"),
    ]
    docs_df = make_documents_df(spark, rows + make_edge_case_rows())
    input_columns = docs_df.columns
    ids_by_stage = [{doc_id for doc_id, *_ in rows + make_edge_case_rows()}]
    for name, stage in corpus_pipeline.STAGES:
        previous_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, data_dir), name
        )
        assert docs_df.columns[: len(input_columns)] == input_columns
        ids_by_stage.append(
            {doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id"))}
        )
    removed_ids = [
        input_ids - output_ids
        for input_ids, output_ids in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids[:3] == [TOXIC, COPIES | {9004}, LEAKING]
    assert previous_df.count() > len(ids_by_stage[-1])
    assert_same_rows(
        collect_rows(docs_df.select("doc_id", "text")),
        collect_rows(previous_df.select("doc_id", "text")),
    )
    assert docs_df.select("shard", "position").distinct().count() == docs_df.count()


def test_empty_corpus(spark, data_dir):
    make_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0


def test_spreads_repeats_across_shards_and_reuses_saved_slot_map(spark, data_dir):
    rows = [(n, generate_text(n, 30), f"s{n % 3}") for n in range(1000, 1400)]
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    sharded_df = corpus_pipeline.run(spark, data_dir)
    shards_by_doc = collect_rows(
        sharded_df.groupBy("doc_id").agg({"shard": "collect_list"})
    )
    shard_pairs = [shards for _, shards in shards_by_doc if len(shards) == 2]
    assert len(shard_pairs) > 100 and sum(a == b for a, b in shard_pairs) < 0.15 * len(
        shard_pairs
    )

    slot_map_path = corpus_pipeline.get_slot_map_path(spark, data_dir)
    first_map = SlotMap.load(spark, slot_map_path)
    resharded_df = corpus_pipeline.assign_shards(spark, sharded_df, data_dir)
    assert_same_rows(collect_rows(resharded_df), collect_rows(sharded_df))
    second_map = SlotMap.load(spark, slot_map_path)
    assert (
        first_map.version,
        second_map.version,
        second_map.moved_since(first_map),
    ) == (1, 2, [])
