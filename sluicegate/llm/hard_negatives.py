"""Mine hard negatives for contrastive training: rows of other labels that score close to a positive.

The search is exact. Anchors are grouped into trees and all rows into blocks, both of bounded size,
and each (tree, block) tile is searched in its own task; see :mod:`sluicegate.llm.anchor_tree`.
Rows are hash-partitioned by id, so frequent labels and frequent vectors do not cause skew.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicegate.llm.anchor_tree import search_windows
from sluicegate.llm.batches import concat_ranges
from sluicegate.session import Workspace, materialize, shuffle_partition_count

# Target number of anchors per tree, and maximum total number of vector components per block.
TREE_ANCHORS = 2048
BLOCK_VALUES = 1 << 21

_MIN_BLOCK_ROWS = 256
_N_HYPERPLANES = 8
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_HIT_COLUMNS = ("anchor_id", "window_id", "vec_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining each anchor's positives and negatives.

    Attributes:
        n_positives: Number of top-scoring rows with the anchor's label to use as positives.
        n_negatives: Maximum number of negatives per positive.
        min_percent: Minimum negative score as a percentage of the positive's, to skip easy negatives.
        max_percent: Maximum negative score as such a percentage, to skip likely mislabelled positives.
        scale: Quantization factor; a component ``x`` becomes the integer ``floor(scale * x)``.
    """

    n_positives: int = 5
    n_negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives, self.scale) < 1:
            raise ValueError("n_positives, n_negatives and scale must be at least 1")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("Expected 0 <= min_percent <= max_percent <= 100")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine (anchor, positive, negative) triples from rows of ``vec_id``, ``embedding``, ``label``.

    A row's score is its integer inner product with the anchor. Rows are ranked by descending score,
    with ties broken by the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based),
    ``negative_id``, ``positive_score`` and ``negative_score``. Anchors and positives without a
    match are omitted.

    A row is excluded if its id, label or vector is null, or if a component is null, not finite or
    overflows 64 bits once scaled. Pairs whose score overflows 64 bits never match. Shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the greatest by label and vector. Other
    columns are ignored, and empty input gives an empty result.
    """
    with Workspace(vectors.sparkSession) as workspace:
        quantized = materialize(
            _quantize_vectors(vectors, is_anchor, config.scale), "quantized"
        )
        n_rows, n_anchors, n_dims = quantized.agg(
            F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))
        ).first()
        n_trees = max(1, math.ceil(n_anchors / TREE_ANCHORS))
        parallel_blocks = min(
            shuffle_partition_count(quantized.sparkSession) // n_trees,
            n_rows // _MIN_BLOCK_ROWS,
        )
        n_blocks = max(
            1, parallel_blocks, math.ceil(n_rows * (n_dims or 1) / BLOCK_VALUES)
        )
        grid = _TileGrid(quantized.drop("is_anchor"), n_trees, n_blocks)
        anchors = materialize(
            _assign_anchors_to_trees(quantized.filter("is_anchor"), n_trees), "anchors"
        )

        unbounded_window = F.array(
            _score_window(F.lit(0), F.lit(_LOWEST), F.lit(_HIGHEST))
        )
        positives = grid.search(
            anchors.withColumn("windows", unbounded_window), True, config.n_positives
        )
        positives = positives.selectExpr(
            "anchor_id", "vec_id AS positive_id", "score AS positive"
        )
        positives = materialize(positives, "positives")

        one_percent = F.col("positive").cast("decimal(19,0)") / 100
        low = F.ceil(one_percent * config.min_percent)
        high = F.floor(one_percent * config.max_percent)
        windows = F.collect_list(_score_window(F.col("positive_id"), low, high)).alias(
            "windows"
        )
        windows = positives.filter(low <= high).groupBy("anchor_id").agg(windows)
        negatives = grid.search(
            anchors.join(windows, "anchor_id"), False, config.n_negatives
        )
        triples = negatives.withColumnRenamed("window_id", "positive_id").join(
            positives, ["anchor_id", "positive_id"]
        )
        aliases = (
            "vec_id AS negative_id",
            "positive AS positive_score",
            "score AS negative_score",
        )
        return workspace.keep(
            triples.selectExpr("anchor_id", "positive_id", "rank", *aliases), "triples"
        )


def _quantize_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = F.forall(scaled, lambda x: F.abs(x) < float(_HIGHEST))
    row = F.struct(
        F.col("label").cast("string").alias("label"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    return (
        vectors.filter(
            F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_valid
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(row).alias("row"))
        .select("vec_id", "row.*")
    )


def _assign_anchors_to_trees(anchors: DataFrame, n_trees: int) -> DataFrame:
    """Range-partition anchors by label and random-hyperplane hash, so similar ones share a tree."""

    def hyperplane_bit(plane: int) -> Column:
        signed = F.transform(
            "vector", lambda x, i: x * F.signum(F.xxhash64(i, F.lit(plane)))
        )
        return F.aggregate(signed, F.lit(0.0), lambda acc, x: acc + x) > 0

    signature = F.array(*map(hyperplane_bit, range(_N_HYPERPLANES)))
    return (
        anchors.withColumn("cell", signature)
        .repartitionByRange(n_trees, "label", "cell", "vec_id")
        .selectExpr(
            "vec_id AS anchor_id", "label", "vector", "spark_partition_id() AS tree"
        )
    )


def _score_window(window_id: Column, low: Column, high: Column) -> Column:
    fields = {"id": window_id, "low": low, "high": high}
    return F.struct(*(value.cast("long").alias(name) for name, value in fields.items()))


@dataclass(frozen=True)
class _TileGrid:
    """The candidate rows, and the tree and block counts that split a search into tiles."""

    rows: DataFrame
    n_trees: int
    n_blocks: int

    def search(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return the top ``k`` rows, with their ``rank``, in each of the anchors' ``windows``."""

        def explode_range(count: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

        block = F.pmod(F.xxhash64("vec_id"), F.lit(self.n_blocks)).cast("int")
        trees = anchors.withColumn("block", explode_range(self.n_blocks))
        blocks = self.rows.withColumn("block", block).withColumn(
            "tree", explode_range(self.n_trees)
        )
        tiles = trees.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
        hits = tiles.applyInArrow(
            lambda tree, rows: _search_tile(tree, rows, same_label, k),
            ", ".join(f"{name} long" for name in _HIT_COLUMNS),
        )
        rank_window = Window.partitionBy("anchor_id", "window_id").orderBy(
            F.desc("score"), "vec_id"
        )
        return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )


def _search_tile(tree: pa.Table, block: pa.Table, same_label: bool, k: int) -> pa.Table:
    hits = [np.zeros((len(_HIT_COLUMNS), 0), dtype=np.int64)]
    if len(tree) and len(block):
        block = block.sort_by("vec_id")
        anchor_ids = tree["anchor_id"].to_numpy()
        candidate_ids = block["vec_id"].to_numpy()
        combined = pa.concat_tables(
            table.select(["label", "vector"]) for table in (tree, block)
        )
        labels = (
            combined["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        anchor_labels, labels = np.split(labels, [len(tree)])
        anchors, candidates = np.split(
            _to_padded_matrix(combined["vector"].combine_chunks()), [len(tree)]
        )
        windows = tree["windows"].to_pylist()

        def eligible_mask(anchor: int) -> np.ndarray:
            return ((labels == anchor_labels[anchor]) == same_label) & (
                candidate_ids != anchor_ids[anchor]
            )

        bounds = [
            [(window["low"], window["high"]) for window in anchor_windows]
            for anchor_windows in windows
        ]
        for result in search_windows(anchors, candidates, bounds, eligible_mask, k):
            for window, (indices, scores) in zip(windows[result.anchor], result.best):
                keys = np.full(
                    (len(indices), 2), (anchor_ids[result.anchor], window["id"])
                )
                hits.append(np.vstack([keys.T, candidate_ids[indices], scores]))
    return pa.table(list(np.hstack(hits)), _HIT_COLUMNS)


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), dtype=np.int64)
    matrix.put(
        concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths),
        vectors.flatten(),
    )
    return matrix
