"""Near-duplicate embedding detection using NN-descent (Dong, Charikar and Li, 2011).

Random projections initialize each vector's neighbour list. Each iteration then compares a vector's
neighbours with each other and keeps the nearest. A list doubles in size when links fill it.
Once no new links are found, recall is estimated by brute-force search on a sample. If it is too
low, the search continues with new projections and finally falls back to exact blockwise comparison.

A large cluster of near-duplicates would fill its neighbour lists with all of its pairs, so dense
clusters are separated first and their links are only counted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicegate.llm.batches import iter_rows
from sluicegate.llm.components import connected_components
from sluicegate.llm.crowds import (
    NO_CLUSTER,
    compute_cluster_links,
    assign_dense_clusters,
)
from sluicegate.llm.frames import skew_aware_join
from sluicegate.llm.vectors import iter_group_indices, lsh_signatures, to_unit_matrix
from sluicegate.session import Workspace, materialize, shuffle_partition_count

_LEAF = 128
_TILE = 512
_PROPOSALS_PER_NODE = 2
_EDGE_SCHEMA = "src long, dst long, cosine double"


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for the NN-descent search.

    Attributes:
        neighbours: Initial size of each neighbour list.
        fanout: Approximate number of neighbourhoods compared per vector in each iteration.
        audit_size: Initial size of the sample searched by brute force to estimate recall.
        audit_linked: The sample grows until this many of its vectors have a link.
        max_audit_values: Maximum total vector components in the sample, which is sent to every task.
        target_recall: Minimum mean per-vector recall.
        attempts: Maximum number of attempts to reach the target, each with new projections. After
            that, all labels not shown by the audit to meet the target are searched exactly.
        max_crowds: Maximum number of dense clusters whose links are counted without enumerating them.
            Smaller clusters go through the regular search.
    """

    neighbours: int = 8
    fanout: int = 8
    audit_size: int = 512
    audit_linked: int = 32
    max_audit_values: int = 1 << 22
    target_recall: float = 0.98
    attempts: int = 4
    max_crowds: int = 1024
    seed: int = 0


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    descent: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) with cosine similarity >= ``threshold``.

    Only vectors with the same label and dimension are compared, in double precision. Identical
    vectors are deduplicated first, so copies add no search cost. There are no false positives, but
    some links may be missed; ``audited_recall`` estimates recall. It is never below the target, and
    is null if even the largest sample had no links. Links involving a dense cluster are never missed.

    Returns one row per id: ``vec_id``, ``n_links`` (number of directly linked vectors),
    ``component_id`` (the smallest reachable id), ``kept``, ``n_searched_links`` (links found by the
    search, excluding exact duplicates and dense clusters) and ``audited_recall``. A row has no links
    if its id, label or vector is null, or the vector is empty, zero, or has a null or non-finite
    component. Rows with the same id are deduplicated, keeping the greatest by label and vector.
    Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must be between 0 and 1")
    with Workspace(vectors.sparkSession) as workspace:
        prepared = materialize(_prepare_vectors(vectors), "vectors")
        nodes = prepared.filter(F.col("group").isNotNull()).groupBy(
            "group", "embedding"
        )
        nodes = nodes.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        nodes = materialize(nodes, "nodes")
        assignments = assign_dense_clusters(
            nodes, threshold, descent.max_crowds, descent.seed
        )
        assignments = materialize(assignments, "placed-nodes")
        unclustered = assignments.filter(F.col("crowd") == NO_CLUSTER).select(
            nodes.columns
        )
        links, recall = _search_links(unclustered, threshold, descent)

        searched_links = links.join(
            nodes.select(F.col("node").alias("dst"), "copies"), "dst"
        )
        searched_links = searched_links.selectExpr(
            "src AS node", "copies AS linked", "dst AS partner", "copies"
        )
        all_links = searched_links.unionByName(
            compute_cluster_links(assignments, threshold), allowMissingColumns=True
        )
        all_links = materialize(all_links, "partners")
        components = connected_components(
            all_links.selectExpr("node AS a", "partner AS b")
        )
        link_counts = all_links.groupBy("node").agg(
            F.sum("linked").alias("linked"), F.sum("copies").alias("searched")
        )
        node_stats = nodes.join(link_counts, "node", "left").join(
            components, "node", "left"
        )
        component_id = F.coalesce("component", "node", "vec_id")
        result = prepared.join(node_stats, ["group", "embedding"], "left").select(
            "vec_id",
            (F.coalesce("linked", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            F.col("vec_id").eqNullSafe(component_id).alias("kept"),
            F.coalesce("searched", F.lit(0)).alias("n_searched_links"),
            F.lit(recall).cast("double").alias("audited_recall"),
        )
        return workspace.keep(result, "vector-duplicates")


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id and add the blocking key ``group``, which is null for invalid rows."""
    max_row = F.max(
        F.struct(F.col("label").cast("string").alias("label"), "embedding")
    ).alias("row")
    deduped = vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(max_row)
    embedding = F.col("row.embedding")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    )
    group = F.concat(F.size(embedding).cast("string"), F.lit(":"), F.col("row.label"))
    return deduped.select(
        "vec_id", embedding.alias("embedding"), F.when(is_valid, group).alias("group")
    )


def _search_links(
    nodes: DataFrame, threshold: float, descent: NNDescentConfig
) -> tuple[DataFrame, float | None]:
    """Run NN-descent and return the links, in both directions, and their estimated recall."""
    is_link = F.col("cosine") >= threshold
    max_group_size = nodes.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    graph = nodes.sparkSession.createDataFrame([], _EDGE_SCHEMA)
    for attempt in range(descent.attempts):
        seed = descent.seed * descent.attempts + attempt
        leaves = _build_projection_leaves(
            nodes, _table_count(max_group_size, threshold), seed
        )
        graph = _merge_neighbour_lists(
            graph,
            _compare_within_tiles(leaves, _LEAF, threshold),
            is_link,
            descent.neighbours,
        )
        for step in count():
            is_new = F.col("fresh") & is_link if step else F.lit(True)
            tiles = _build_neighbourhood_tiles(
                graph, nodes, is_new, descent.fanout, F.lit(f"{seed}:{step}")
            )
            graph = _merge_neighbour_lists(
                graph,
                _compare_within_tiles(tiles, 2 * _TILE, threshold),
                is_link,
                descent.neighbours,
            )
            if graph.filter(F.col("fresh") & is_link).isEmpty():
                break
        links = graph.filter(is_link).select("src", "dst")
        ground_truth = _sample_ground_truth(nodes, threshold, descent, seed)
        recall = (
            _compute_recall_per_vector(ground_truth, links)
            .agg(F.avg("share"))
            .first()[0]
        )
        if recall is None or recall >= descent.target_recall:
            return links, recall

    group_recall = (
        _compute_recall_per_vector(ground_truth, links)
        .groupBy("group")
        .agg(F.avg("share").alias("recall"))
    )
    passing_groups = group_recall.filter(F.col("recall") >= descent.target_recall)
    exact_edges = _compare_within_tiles(
        _build_block_pair_tiles(nodes.join(passing_groups, "group", "left_anti")),
        None,
        threshold,
    )
    links = (
        _merge_neighbour_lists(graph, exact_edges, is_link, descent.neighbours)
        .filter(is_link)
        .select("src", "dst")
    )
    return (
        links,
        _compute_recall_per_vector(ground_truth, links).agg(F.avg("share")).first()[0],
    )


def _build_block_pair_tiles(nodes: DataFrame) -> DataFrame:
    """Split each group into blocks of about ``_TILE`` vectors and build one tile per block pair."""
    n_blocks = F.greatest(F.ceil(F.count("*") / _TILE), F.lit(2)).alias("n_blocks")
    assignments = (
        skew_aware_join(nodes, nodes.groupBy("group").agg(n_blocks), "group")
        .withColumn("own", F.pmod(F.xxhash64("node"), "n_blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .filter("own != other")
    )
    tile = F.concat_ws(
        ":", F.least("own", "other"), F.greatest("own", "other"), "group"
    )
    return (
        assignments.withColumn("tile", tile)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def _table_count(group_size: int, threshold: float) -> int:
    """Return the number of LSH tables needed for 99.5% of pairs at the threshold to share a leaf."""
    depth = max(1.0, math.log2(max(group_size, 1) / _LEAF) + 1)
    collision_prob = (1 - math.acos(threshold) / math.pi) ** depth
    return max(4, math.ceil(math.log(0.005) / math.log(1 - collision_prob)))


def _build_projection_leaves(nodes: DataFrame, n_tables: int, seed: int) -> DataFrame:
    """Replicate the vectors once per LSH table and sort them by random-hyperplane signature.

    Adjacent rows share a branch of a random projection tree whose depth adapts to the data.
    """
    with_signatures = nodes.withColumn(
        "signatures", lsh_signatures(F.col("embedding"), n_tables, seed)
    )
    assignments = with_signatures.select(
        "*", F.posexplode("signatures").alias("table", "signature")
    ).select(
        F.concat_ws(":", "table", "group").alias("tile"),
        "signature",
        F.xxhash64("node", "table").alias("tie"),
        "node",
        "embedding",
    )
    sort_keys = ("tile", "signature", "tie")
    partitioned = assignments.repartitionByRange(
        shuffle_partition_count(nodes.sparkSession), *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys)


def _build_neighbourhood_tiles(
    graph: DataFrame, nodes: DataFrame, is_new: Column, fanout: int, salt: Column
) -> DataFrame:
    """Build tiles of each pivot's forward and reverse neighbours for the NN-descent local join.

    Only pivots with an ``is_new`` edge are used. Large neighbourhoods overlap heavily, so a sample
    still compares each pair several times. A hub's neighbourhood is salted across multiple tiles.
    """
    symmetric_edges = graph.withColumn("news", is_new).selectExpr(
        "stack(2, src, dst, dst, src) AS (pivot, node)", "news"
    )
    members = symmetric_edges.groupBy("pivot", "node").agg(F.max("news").alias("news"))
    pivots = members.groupBy("pivot").agg(
        F.count("*").alias("size"), F.max("news").alias("news")
    )
    is_sampled = (
        F.pmod(F.xxhash64("pivot", salt), F.least("size", F.lit(_TILE))) < fanout
    )
    pivots = pivots.filter(F.col("news") & is_sampled & (F.col("size") > 1)).select(
        "pivot", "size"
    )
    bucket = F.pmod(F.xxhash64("pivot", "node", salt), F.ceil(F.col("size") / _TILE))
    tile = F.concat_ws(":", "pivot", bucket).alias("tile")
    assignments = skew_aware_join(members, pivots, "pivot").select(tile, "node")
    tiles = assignments.join(nodes.select("node", "embedding"), "node")
    return tiles.repartition("tile").sortWithinPartitions("tile")


def _compare_within_tiles(
    tiles: DataFrame, max_rows: int | None, threshold: float
) -> DataFrame:
    """Return all links and each row's nearest neighbours within each ``max_rows`` chunk of a tile."""

    def compute_edges(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        nodes = np.array([row["node"].as_py() for row in rows])
        unit_vectors = to_unit_matrix([row["embedding"] for row in rows])
        cosines = unit_vectors @ unit_vectors.T
        np.fill_diagonal(cosines, -np.inf)
        edge_mask = cosines >= threshold
        np.put_along_axis(
            edge_mask, np.argsort(cosines)[:, -_PROPOSALS_PER_NODE:], True, axis=1
        )
        src_idx, dst_idx = np.nonzero(
            (edge_mask | edge_mask.T) & (nodes[:, None] < nodes)
        )
        return nodes[src_idx], nodes[dst_idx], cosines[src_idx, dst_idx]

    def to_record_batch(edges: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(np.concatenate, zip(*edges))), ["src", "dst", "cosine"]
        )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges, n_edges = [], 0
        for _, tile in groupby(iter_rows(batches), key=lambda row: row["tile"].as_py()):
            while rows := list(islice(tile, max_rows)):
                edges.append(compute_edges(rows))
                n_edges += len(edges[-1][0]) + 1
                if n_edges > 100_000:
                    yield to_record_batch(edges)
                    edges, n_edges = [], 0
        if edges:
            yield to_record_batch(edges)

    return tiles.select("tile", "node", "embedding").mapInArrow(
        compare_partition, _EDGE_SCHEMA
    )


def _merge_neighbour_lists(
    graph: DataFrame, candidates: DataFrame, is_link: Column, k: int
) -> DataFrame:
    """Merge in candidate edges and keep each node's top ``k``, doubling ``k`` while links fill it."""
    existing = graph.select(
        F.least("src", "dst"), F.greatest("src", "dst"), "cosine", F.lit(False)
    )
    pairs = (
        candidates.withColumn("fresh", F.lit(True))
        .union(existing)
        .groupBy("src", "dst")
        .agg(F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh"))
    )
    edges = pairs.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "cosine", "fresh"
    )
    src_window = Window.partitionBy("src")
    required_size = F.count_if(is_link).over(src_window) + 1
    doublings = F.greatest(F.lit(0), F.ceil(F.log2(required_size / k)))
    rank = F.row_number().over(src_window.orderBy(F.desc("cosine"), "dst"))
    ranked = edges.withColumn("listed", rank <= k * F.pow(2, doublings))
    return materialize(ranked.filter("listed").drop("listed"), "neighbours")


def _sample_ground_truth(
    nodes: DataFrame, threshold: float, descent: NNDescentConfig, seed: int
) -> DataFrame:
    """Return the exact links of a sample, grown until enough nodes have links or it hits its cap."""
    n_nodes, max_dim = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    max_sample_size = min(n_nodes, descent.max_audit_values // (max_dim or 1))
    sample_size = descent.audit_size
    while True:
        sample = (
            nodes.orderBy(F.xxhash64("node", F.lit(seed)), "node")
            .limit(sample_size)
            .toArrow()
        )
        ground_truth = materialize(
            _find_exact_links(sample, nodes, threshold), "audited-links"
        )
        n_linked = ground_truth.select("src").distinct().count()
        if n_linked >= descent.audit_linked or sample_size >= max_sample_size:
            return ground_truth
        sample_size = min(
            max_sample_size, 2 * sample_size * descent.audit_linked // (n_linked + 1)
        )


def _find_exact_links(
    sample: pa.Table, nodes: DataFrame, threshold: float
) -> DataFrame:
    queries = {}
    for group, rows in groupby(
        iter_rows(sample.sort_by("group").to_batches()), lambda r: r["group"]
    ):
        ids, vectors = zip(*((row["node"].as_py(), row["embedding"]) for row in rows))
        queries[group.as_py()] = np.array(ids), to_unit_matrix(vectors)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, indices in iter_group_indices(batch):
                if group in queries:
                    yield from iter_links(batch.take(indices), *queries[group])

    def iter_links(
        rows: pa.RecordBatch, query_ids: np.ndarray, query_vectors: np.ndarray
    ) -> Iterator:
        candidates = to_unit_matrix(list(rows["embedding"])).T
        for start in range(0, len(query_ids), _TILE):
            query_idx, row_idx = np.nonzero(
                query_vectors[start : start + _TILE] @ candidates >= threshold
            )
            matches = (
                rows.select(["group", "node"])
                .take(row_idx)
                .rename_columns(["group", "dst"])
            )
            yield matches.append_column("src", pa.array(query_ids[start + query_idx]))

    return nodes.mapInArrow(
        search_partition, "group string, dst long, src long"
    ).filter("src != dst")


def _compute_recall_per_vector(ground_truth: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``group`` and recall (``share``) of each sampled vector that has a true link."""
    joined = ground_truth.join(
        links.withColumn("found", F.lit(1)), ["src", "dst"], "left"
    )
    return joined.groupBy("group", "src").agg(
        (F.count("found") / F.count("*")).alias("share")
    )
