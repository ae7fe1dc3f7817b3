"""Build a sharded training mix from raw documents: filter, deduplicate, decontaminate, mix, shard.

Every stage processes the full text, passes extra columns through regardless of their names, and
returns an empty DataFrame for empty input.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from sluicegate.llm.decontamination import decontaminate
from sluicegate.llm.jaccard_join import drop_near_duplicates
from sluicegate.llm.queries import (
    N_SHARDS,
    plan_training_mix,
    read_table,
    build_toxicity_model,
)
from sluicegate.llm.sharding import (
    ID_EPOCH_KEY,
    balance_shards,
    with_epoch,
    with_position,
)
from sluicegate.llm.toxicity import drop_toxic
from sluicegate.session import Workspace, materialize, shared_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents.

    Null or empty text is scored as having no toxic features, and very long text gets the score of
    its most toxic segment. Duplicate rows are kept or dropped together. If there are no labels,
    nothing is dropped.
    """
    return drop_toxic(docs, build_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null or empty text never matches another document and is kept. Duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage or an entire short benchmark item.

    Null or empty text counts as uncontaminated. Rows with the same id, including a null id, are
    kept or dropped together.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mix.

    A null source is treated as its own source. Null or empty text has zero weight but is sampled
    like any other. Duplicate rows are sampled together.
    """
    return plan_training_mix(docs).apply(docs)


def get_slot_map_path(spark: SparkSession, sf_dir: str) -> str:
    """Return the default path of a corpus's versioned slot map. Runs never delete its versions."""
    return f"{shared_folder(spark)}/slot-maps/{hashlib.sha256(sf_dir.encode()).hexdigest()[:16]}"


def assign_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, slot_map: str | None = None
) -> DataFrame:
    """Add or replace the ``epoch``, ``virtual_slot``, ``shard`` and in-shard ``position`` columns.

    Each run writes a new version of the slot map to the ``slot_map`` directory, so that rebalancing
    moves as few slots as possible. Copies of a document get different epochs and are assigned
    independently. Null or empty text counts only its per-record overhead towards the shard size.
    """
    epoch_df = materialize(with_epoch(docs), "epochs")
    slot_map_path = slot_map or get_slot_map_path(spark, sf_dir)
    latest_slot_map = balance_shards(
        epoch_df, slot_map_path, N_SHARDS, key=ID_EPOCH_KEY
    )
    return with_position(epoch_df, latest_slot_map, ID_EPOCH_KEY)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, slot_map: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for name, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return workspace.keep(last_stage(spark, docs, sf_dir, slot_map), last_name)
