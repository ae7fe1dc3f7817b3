import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluicegate.llm import hard_negatives
from sluicegate.llm.anchor_tree import ROOT, search_windows, build_spanning_tree
from sluicegate.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.support import assert_same_rows, collect_rows

VECTORS_DDL = "vec_id long, embedding array<double>, label int"
POINTS = st.lists(
    st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=1, max_size=12
)


def brute_force(rows, is_anchor, config=MiningConfig()):
    """Yield the expected triplets by scoring every pair with arbitrary-precision Python integers."""
    valid_vectors = {
        vec_id: (label, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for anchor_id in filter(is_anchor, valid_vectors):
        anchor_label, anchor = valid_vectors[anchor_id]
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, (label, vector) in valid_vectors.items()
            if vec_id != anchor_id
        )
        ranked = [
            (-negated_score, vec_id, same_label)
            for negated_score, vec_id, same_label in ranked
            if abs(negated_score) < 2**63
        ]
        for positive_score, positive_id, _ in [row for row in ranked if row[2]][
            : config.n_positives
        ]:
            negatives = [
                (vec_id, positive_score, score)
                for score, vec_id, same_label in ranked
                if not same_label
                and config.min_percent * positive_score
                <= 100 * score
                <= config.max_percent * positive_score
            ]
            for rank, negative in enumerate(negatives[: config.n_negatives], 1):
                yield anchor_id, positive_id, rank, *negative


def assert_matches_brute_force(spark, rows, step, config=MiningConfig()):
    vectors_df = spark.createDataFrame(rows, VECTORS_DDL)
    vectors_df = vectors_df.withColumns(
        {name: F.lit("extra") for name in ("vector", "rank", "block")}
    )
    triplets_df = mine_hard_negatives(vectors_df, F.col("vec_id") % step == 0, config)
    expected = list(brute_force(rows, lambda vec_id: vec_id % step == 0, config))
    assert_same_rows(collect_rows(triplets_df), expected)
    return expected


def make_clustered_vectors(n, spread, seed=0):
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(1).normal(size=(4, 16))
    return centroids[np.arange(n) % 4] + spread * rng.normal(size=(n, 16))


def test_spanning_tree_connects_each_anchor_by_shortest_edge():
    anchors = np.array([[10, 0], [11, 0], [0, 3], [11, 5], [12, 0], [13, 0]])
    expected_children = {ROOT: [0, 2], 0: [1], 1: [4, 3], 2: [], 3: [], 4: [5], 5: []}
    assert build_spanning_tree(anchors) == expected_children


@given(
    POINTS,
    POINTS,
    st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 40)), max_size=3),
)
def test_pruning_does_not_drop_top_candidates(anchors, candidates, windows):
    anchors, candidates = np.array(anchors), np.array(candidates)

    def get_eligible_mask(anchor):
        return np.arange(len(candidates)) % 5 != anchor

    results = list(
        search_windows(
            anchors, candidates, [windows] * len(anchors), get_eligible_mask, 2
        )
    )
    assert sorted(result.anchor for result in results) == list(range(len(anchors)))
    for result in results:
        scores = candidates @ anchors[result.anchor]
        for (low, high), (top_rows, top_scores) in zip(
            windows, result.best, strict=True
        ):
            rows_in_window = np.flatnonzero(
                get_eligible_mask(result.anchor) & (scores >= low) & (scores <= high)
            )
            assert (
                top_rows.tolist()
                == sorted(rows_in_window, key=lambda row: -scores[row])[:2]
            )
            assert top_scores.tolist() == scores[top_rows].tolist()


def test_prunes_most_candidates_for_nearby_anchors():
    anchors = np.int64(256 * make_clustered_vectors(200, 0.01))
    candidates = np.int64(256 * make_clustered_vectors(4000, 0.5))
    windows = [[(300_000, 600_000)]] * len(anchors)
    results = list(search_windows(anchors, candidates, windows, lambda _: np.True_, 10))
    assert all(len(result.best[0][0]) == 10 for result in results)
    assert sum(result.n_scored for result in results) < 0.15 * len(anchors) * len(
        candidates
    )


@pytest.mark.parametrize("tree_anchors", [7, 2048], ids=["many tiles", "one tree"])
def test_triplets_match_brute_force_with_many_duplicate_vectors(
    spark, monkeypatch, tree_anchors
):
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", tree_anchors)
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 200 * tree_anchors)
    points = make_clustered_vectors(400, 0.7)
    points[::3] = points[0]
    rows = [(n - 50, vector, n % 5) for n, vector in enumerate(points.tolist())]
    assert len(assert_matches_brute_force(spark, rows, step=10)) > 1500


def test_score_window_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 91, 3: 90, 4: 90, 5: 30, 6: 29}
    rows = [(0, [1.0], 0), *((n, [float(x)], int(n > 1)) for n, x in scores.items())]
    expected = assert_matches_brute_force(spark, rows, 100, MiningConfig(scale=1))
    assert expected == [
        (0, 1, 1, 3, 100, 90),
        (0, 1, 2, 4, 100, 90),
        (0, 1, 3, 5, 100, 30),
    ]


def test_edge_case_rows_match_brute_force(spark):
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    edge_case_vectors = [
        [],
        [0.0, 0.0],
        [0.5],
        [0.5, 0.5, 9.0],
        [-1.0, -1.0],
        [1e9, 1e9],
        [2e9, 0.0],
    ]
    vectors = [*invalid_vectors, *edge_case_vectors, *([1.0, n / 4] for n in range(6))]
    rows = [
        (2 * n + label, v, label) for n, v in enumerate(vectors) for label in (0, 1)
    ]
    rows += [
        rows[-1],
        (None, [1.0, 1.0], 0),
        (99, [1.0, 1.0], None),
        (102, [1.0, 1.0], 7),
    ]
    assert assert_matches_brute_force(spark, rows, step=3)


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (2, [1.0], 0)]], ids=["empty", "no anchor"]
)
def test_returns_no_triplets_without_anchors(spark, rows):
    assert assert_matches_brute_force(spark, rows, step=100) == []
