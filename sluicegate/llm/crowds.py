"""Count similarity links in dense clusters of near-duplicate vectors without materializing pairs.

Two vectors are linked if their cosine similarity meets the threshold. Every member of a cluster
(the ``crowd`` column) links to its leader, so the cluster is connected. Core members lie within
half the threshold angle of the centroid, so by the triangle inequality they all link to each other.
A non-member can link to a member only if it lies in the cluster's boundary region (``rims``),
within twice the threshold angle of the leader. Non-core members and boundary vectors are compared
with the members in tiles that return only counts, so every link incident to a cluster is counted
exactly.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicegate.llm.batches import iter_rows
from sluicegate.llm.vectors import iter_group_indices, lsh_signatures, to_unit_matrix

NO_CLUSTER = -1

_DENSE_CELL_MIN_SIZE = 16
_TILE = 512
# Tolerance that prevents rounding error from moving a pair across the threshold.
_EPSILON = 1e-9


def assign_dense_clusters(
    nodes: DataFrame, threshold: float, max_crowds: int, seed: int
) -> DataFrame:
    """Add each node's cluster id (``crowd``), ``core`` flag and boundary cluster ids (``rims``).

    A member's ``rims`` lists only clusters with a higher id, so each pair is compared once.
    Leaders are selected from the ``max_crowds`` largest random-projection LSH buckets, using a
    sample of 16 vectors from each. Near-duplicates without a leader are assigned ``NO_CLUSTER``
    and left to the caller's similarity search.
    """
    angle = math.acos(threshold)
    core_threshold = math.cos(angle / 2) + _EPSILON
    boundary_threshold = math.cos(2 * angle) - _EPSILON
    leaders_bc = nodes.sparkSession.sparkContext.broadcast(
        _select_cluster_leaders(nodes, threshold, max_crowds, seed)
    )

    def assign_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        labels = np.full(len(batch), NO_CLUSTER)
        is_core = np.zeros(len(batch), dtype=bool)
        boundary_ids = [[] for _ in range(len(batch))]
        for group, rows in iter_group_indices(batch):
            if group in leaders_bc.value:
                cluster_ids, leaders, centroids = map(
                    np.array, zip(*leaders_bc.value[group])
                )
                unit_vectors = to_unit_matrix(list(batch["embedding"].take(rows)))
                cosines = unit_vectors @ leaders.T
                nearest = cosines.argmax(axis=1)
                is_member = cosines.max(axis=1) >= threshold + _EPSILON
                labels[rows] = np.where(is_member, cluster_ids[nearest], NO_CLUSTER)
                is_core[rows] = is_member & (
                    (unit_vectors * centroids[nearest]).sum(axis=1) >= core_threshold
                )
                for row, col in np.argwhere(
                    (cosines >= boundary_threshold) & (cluster_ids > labels[rows, None])
                ):
                    boundary_ids[rows[row]].append(cluster_ids[col])
        result = batch.append_column("crowd", pa.array(labels))
        result = result.append_column("core", pa.array(is_core))
        return result.append_column(
            "rims", pa.array(boundary_ids, pa.list_(pa.int64()))
        )

    cluster_schema = StructType.fromDDL("crowd long, core boolean, rims array<long>")
    schema = StructType(nodes.schema.fields + cluster_schema.fields)
    return nodes.mapInArrow(lambda batches: map(assign_batch, batches), schema)


def compute_cluster_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """Count the links incident to a cluster, given the output of ``assign_dense_clusters``.

    Returns a few rows per ``node``. Their ``linked`` values sum to the total ``copies`` of the
    other nodes it reaches through those links. Each ``partner`` is the smallest member of the
    cluster involved, which is sufficient to compute connected components.
    """
    is_core = F.col("core")
    is_probe = F.col("probing")
    node_cols = ("node", "copies", "embedding", "core")
    members = nodes.filter(F.col("crowd") != NO_CLUSTER).select("crowd", *node_cols)
    boundary_nodes = nodes.select(F.explode("rims").alias("crowd"), *node_cols)
    assignments = (
        members.withColumns({"probing": F.lit(False), "rim": F.lit(False)})
        .union(
            members.filter(~is_core).withColumns(
                {"probing": F.lit(True), "rim": F.lit(False)}
            )
        )
        .union(boundary_nodes.withColumns({"probing": F.lit(True), "rim": F.lit(True)}))
    )
    cluster_stats = assignments.groupBy("crowd").agg(
        F.min(F.when(~is_probe, F.col("node"))).alias("partner"),
        F.sum(F.when(~is_probe & is_core, F.col("copies"))).alias("core_copies"),
        F.ceil(F.count_if(~is_probe) / _TILE).alias("member_pieces"),
        F.ceil(F.count_if(is_probe) / _TILE).alias("probe_pieces"),
    )
    # Safe to broadcast: one row per leader, and ``assign_dense_clusters`` caps the leader count.
    assignments = assignments.join(F.broadcast(cluster_stats), "crowd")
    core_link_count = (
        F.when(is_core, F.col("core_copies") - F.col("copies"))
        .otherwise(0)
        .alias("linked")
    )
    core_links = assignments.filter(~is_probe).select(
        "node", core_link_count, "partner"
    )

    n_blocks = F.when(is_probe, F.col("probe_pieces")).otherwise(F.col("member_pieces"))
    n_other_blocks = F.when(is_probe, F.col("member_pieces")).otherwise(
        F.col("probe_pieces")
    )
    replicated = assignments.withColumn(
        "faced",
        F.explode(F.when(n_other_blocks > 0, F.sequence(F.lit(1), n_other_blocks))),
    )
    block_id = F.pmod(F.xxhash64("node"), n_blocks) + 1
    tile_coords = F.when(is_probe, F.array("faced", block_id)).otherwise(
        F.array(block_id, "faced")
    )
    tile_key = F.concat_ws(":", "crowd", tile_coords.cast("array<string>")).alias(
        "tile"
    )
    tiles = replicated.select(tile_key, "probing", "rim", "partner", *node_cols)
    return core_links.union(_count_cross_links(tiles, threshold))


def _select_cluster_leaders(
    nodes: DataFrame, threshold: float, max_crowds: int, seed: int
) -> dict[str, list[tuple[int, np.ndarray, np.ndarray]]]:
    """Return the cluster id, leader and centroid of each dense LSH bucket, keyed by group.

    The centroid is the normalized mean of the bucket's sample, and the leader is the sampled vector
    closest to it. A bucket is skipped if its leader falls within a larger bucket's cluster.
    """
    key_cols = ["group", "cell"]
    bucketed = nodes.withColumn("cell", lsh_signatures(F.col("embedding"), 1, seed)[0])
    dense_buckets = (
        bucketed.groupBy(*key_cols)
        .count()
        .filter(F.col("count") >= _DENSE_CELL_MIN_SIZE)
    )
    top_buckets = dense_buckets.orderBy(F.desc("count"), *key_cols).limit(max_crowds)
    rank = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(F.xxhash64("node"), "node")
    )
    ranked = bucketed.join(F.broadcast(top_buckets), key_cols).withColumn("rank", rank)
    sort_keys = [
        ("count", "descending"),
        *((name, "ascending") for name in (*key_cols, "rank")),
    ]
    sample = (
        ranked.filter(F.col("rank") <= _DENSE_CELL_MIN_SIZE)
        .toArrow()
        .sort_by(sort_keys)
    )

    leaders_by_group = {}
    for cluster_id, offset in enumerate(range(0, len(sample), _DENSE_CELL_MIN_SIZE)):
        bucket = sample.slice(offset, _DENSE_CELL_MIN_SIZE)
        unit_vectors = to_unit_matrix(list(bucket["embedding"]))
        centroid = unit_vectors.sum(axis=0) / np.linalg.norm(unit_vectors.sum(axis=0))
        leader = unit_vectors[(unit_vectors @ centroid).argmax()]
        group_leaders = leaders_by_group.setdefault(bucket["group"][0].as_py(), [])
        if all(leader @ other < threshold for _, other, _ in group_leaders):
            group_leaders.append((cluster_id, leader, centroid))
    return leaders_by_group


def _count_cross_links(tiles: DataFrame, threshold: float) -> DataFrame:
    """For each row in a tile, sum the ``copies`` it links to on the other side (probe or member)."""

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in groupby(iter_rows(batches), key=lambda row: row["tile"].as_py()):
            rows = list(tile)
            is_probe, is_boundary, is_core, nodes, copies, partners = (
                np.array([row[name].as_py() for row in rows])
                for name in ("probing", "rim", "core", "node", "copies", "partner")
            )
            unit_vectors = to_unit_matrix([row["embedding"] for row in rows])
            is_member = ~is_probe
            adjacency = unit_vectors[is_probe] @ unit_vectors[is_member].T >= threshold
            adjacency &= nodes[is_probe, None] != nodes[is_member]
            # Pairs of non-core members are compared twice, so count them on the probe side only.
            compared_once = is_boundary[is_probe, None] | is_core[is_member]
            link_counts = np.zeros_like(copies)
            link_counts[is_probe] = adjacency @ copies[is_member]
            link_counts[is_member] = copies[is_probe] @ (adjacency & compared_once)
            result = pa.record_batch(
                {"node": nodes, "linked": link_counts, "partner": partners}
            )
            yield result.filter(link_counts > 0)

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(count_links, "node long, linked long, partner long")
