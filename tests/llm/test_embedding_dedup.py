import numpy as np
import pytest
from pyspark.sql import functions as F

from sluicegate.llm import crowds, embedding_dedup
from sluicegate.llm.embedding_dedup import NNDescentConfig, find_near_duplicate_vectors
from sluicegate.llm.queries import group_similar_embeddings, read_table
from tests.llm.corpus import find_connected_components
from tests.support import assert_same_rows, collect_rows, sample_dir


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    return df.withColumns(
        {name: F.lit("extra") for name in ("node", "group", "cosine")}
    )


@pytest.fixture(scope="module")
def rows():
    """Return isolated vectors, pairs above and below the threshold, a chain, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((900, 32))
    neighbors = (
        base_vectors[:150]
        + rng.standard_normal((150, 32)) * np.linspace(0.05, 0.3, 150)[:, None]
    )
    chain = [
        np.cos(0.15 * n) * base_vectors[200] + np.sin(0.15 * n) * base_vectors[202]
        for n in range(1, 12)
    ]
    dense_cluster = base_vectors[300] + 0.03 * rng.standard_normal((300, 32))
    vectors = np.vstack(
        [base_vectors, neighbors, chain, dense_cluster, [base_vectors[0]] * 40]
    )
    labels = [n % 2 if n < 1050 else int(n > 1395) for n in range(len(vectors))]
    return list(zip(rng.permutation(len(labels)).tolist(), vectors.tolist(), labels))


def brute_force(rows):
    ids, matrix, labels = map(np.array, zip(*rows))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (i, n, components[i], i == components[i])
        for i, n in zip(ids.tolist(), adjacency.sum(1))
    ]


def collect_groups(groups_df):
    return collect_rows(groups_df.select("vec_id", "n_links", "component_id", "kept"))


@pytest.mark.parametrize(
    "descent",
    [NNDescentConfig(), NNDescentConfig(max_crowds=0)],
    ids=["crowds", "lists"],
)
def test_links_match_brute_force(spark, rows, descent):
    groups_df = find_near_duplicate_vectors(
        make_vectors_df(spark, rows), descent=descent
    )
    assert_same_rows(collect_groups(groups_df), brute_force(rows))
    assert groups_df.first().audited_recall == 1.0
    max_searched_links = groups_df.agg(F.max("n_searched_links")).first()[0]
    assert (max_searched_links >= 299) == (descent.max_crowds == 0)


def test_sample_table_matches_brute_force(spark):
    input_dir = sample_dir("sf0.01")
    embeddings_df = read_table(spark, input_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    groups_df = group_similar_embeddings(spark, input_dir)
    assert_same_rows(collect_groups(groups_df), brute_force(embeddings_df.collect()))
    # This table has no near-duplicate pairs, so recall is undefined.
    assert groups_df.first().audited_recall is None


def test_partially_linked_clusters_and_border_points_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "_TILE", 50)
    rng = np.random.default_rng(1)
    axes = np.eye(32)

    def make_cluster(angle, size, spread):
        centroid = np.cos(angle) * axes[0] + np.sin(angle) * axes[1]
        return centroid + spread * rng.standard_normal((size, 32)) / np.sqrt(32)

    cluster_a = make_cluster(0, 200, 0.02)
    cluster_b = make_cluster(0.2, 150, 0.02)
    border_points = make_cluster(0, 120, 0.16)
    vectors = np.vstack(
        [
            cluster_a,
            cluster_b,
            make_cluster(1, 400, 0.1),
            border_points,
            cluster_a[:5],
            border_points[:5],
            cluster_a,
        ]
    )
    labels = [int(n >= len(vectors) - len(cluster_a)) for n in range(len(vectors))]
    rows = list(zip(rng.permutation(len(labels)).tolist(), vectors.tolist(), labels))
    assert_same_rows(
        collect_groups(find_near_duplicate_vectors(make_vectors_df(spark, rows))),
        brute_force(rows),
    )


def test_dense_cluster_links_use_one_row_per_member(spark):
    cluster = 1 + 0.03 * np.random.default_rng(2).standard_normal((5000, 32))
    nodes_df = spark.createDataFrame(
        [("32:0", vector, n, 1) for n, vector in enumerate(cluster.tolist())],
        "group string, embedding array<double>, node long, copies long",
    )
    link_counts_df = crowds.compute_cluster_links(
        crowds.assign_dense_clusters(nodes_df, 0.98, max_crowds=8, seed=0), 0.98
    )
    assert_same_rows(collect_rows(link_counts_df), [(n, 4999, 0) for n in range(5000)])


def test_falls_back_to_exact_search_when_recall_audit_fails(spark, rows, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_LEAF", 2)
    monkeypatch.setattr(embedding_dedup, "_table_count", lambda *_: 1)
    monkeypatch.setattr(embedding_dedup, "_TILE", 150)
    groups_df = find_near_duplicate_vectors(
        make_vectors_df(spark, rows), descent=NNDescentConfig(fanout=0, attempts=2)
    )
    assert_same_rows(collect_groups(groups_df), brute_force(rows))
    assert groups_df.first().audited_recall == 1.0


@pytest.mark.parametrize(("most_values", "n_audited"), [(1 << 22, 2), (32 * 4, 0)])
def test_audit_sample_grows_until_link_found_or_limit_reached(
    spark, most_values, n_audited
):
    vectors = np.random.default_rng(3).standard_normal((2000, 32))
    vectors[1] = vectors[0] + 0.01
    nodes_df = spark.createDataFrame(
        [("32:0", vector, n) for n, vector in enumerate(vectors.tolist())],
        "group string, embedding array<double>, node long",
    )
    config = NNDescentConfig(audit_size=4, max_audit_values=most_values)
    assert (
        embedding_dedup._sample_ground_truth(nodes_df, 0.98, config, seed=0).count()
        == n_audited
    )


def test_invalid_vectors_have_no_links(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (31, [1e-300, 1e-300], 1),
    ]
    groups_df = find_near_duplicate_vectors(make_vectors_df(spark, rows))
    assert_same_rows(
        collect_groups(groups_df), [*singletons, (30, 1, 30, True), (31, 1, 30, False)]
    )


def test_empty_table(spark):
    assert find_near_duplicate_vectors(make_vectors_df(spark, [])).count() == 0
