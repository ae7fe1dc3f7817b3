import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sluicegate.llm import jaccard_join, ngram_counts
from sluicegate.llm.components import connected_components
from sluicegate.llm.prefix_tree import SortedSet, find_similar_sets
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    links_of,
    near_duplicate_groups,
    make_edge_case_rows,
    generate_text,
    shingles,
    find_connected_components,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def rows():
    """Return text clusters above and below the threshold, a chain, and texts dominated by a shared passage."""
    texts = [generate_text(n, 40) for n in range(30)]
    for cluster_id in range(6):
        texts += [
            replace_random_words(generate_text(f"f{cluster_id}", 120), n % 6, n)
            for n in range(12)
        ]
    texts += [
        replace_random_words(generate_text("crowd", 150), 1 + n % 4, n)
        for n in range(90)
    ]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{generate_text('passage', 80)} {generate_text(f'own{n}', 4 + n)}"
        for n in range(40)
    ]
    boundary_words = generate_text("bar", 8, vocabulary=10**9).split()
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:7]),
        " ".join(boundary_words[:6]),
        texts[0].upper(),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.fixture
def small_pieces(monkeypatch):
    monkeypatch.setattr(ngram_counts, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 8)


@pytest.mark.parametrize("likely_pass", [True, False])
def test_groups_match_brute_force(spark, rows, small_pieces, monkeypatch, likely_pass):
    if not likely_pass:
        original_likely_tiles = jaccard_join._likely_tiles
        monkeypatch.setattr(
            jaccard_join,
            "_likely_tiles",
            lambda sets_df: original_likely_tiles(sets_df).limit(0),
        )
    groups_df = jaccard_join.find_near_duplicate_groups(make_documents_df(spark, rows))
    assert_same_rows(
        collect_rows(groups_df.drop("class_id")), near_duplicate_groups(rows)
    )


def test_pairs_match_brute_force(spark, rows, small_pieces):
    rows = [row for row in rows if row[0] is not None and row[0] < 9000]
    class_id_by_shingles = {}
    for doc_id, text in rows:
        class_id_by_shingles.setdefault(shingles(text), doc_id)
    sets = list(class_id_by_shingles)
    ids = list(class_id_by_shingles.values())
    pairs_df, members_df = jaccard_join.find_similar_pairs(
        make_documents_df(spark, rows)
    )
    expected = [
        (ids[a], ids[b], len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in links_of(sets)
    ]
    assert 0.75 in [jaccard for _, _, jaccard in expected]
    assert_same_rows(collect_rows(pairs_df), expected)
    assert_same_rows(
        collect_rows(members_df),
        [(i, len(shingles(t)), class_id_by_shingles[shingles(t)]) for i, t in rows],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text("kept", 100)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 0)),
        (8, "twice"),
        (8, "twice"),
        (None, "x"),
    ]
    rows += [(9, None), (9, None)]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id")), [(3,), (8,), (9,), (None,)]
    )


def test_empty_table(spark):
    assert (
        jaccard_join.find_near_duplicate_groups(make_documents_df(spark, [])).count()
        == 0
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    labels = find_connected_components({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        collect_rows(components_df),
        [pair for pair in labels.items() if pair[0] != pair[1]],
    )


set_lists = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)), max_size=8
)


@given(set_lists, set_lists, st.integers(1, 100))
def test_prefix_tree_search_matches_brute_force(indexed, probes, threshold_percent):
    def to_sorted_sets(set_specs):
        return [
            SortedSet(len(tokens) + n_unique, np.array(sorted(tokens)))
            for tokens, n_unique in set_specs
        ]

    actual = {
        (member, probe, overlap)
        for member, matched_probes, overlaps in find_similar_sets(
            to_sorted_sets(indexed), to_sorted_sets(probes), threshold_percent
        )
        for probe, overlap in zip(matched_probes, overlaps)
    }
    assert actual == {
        (i, j, len(a & b))
        for i, (a, n_unique_a) in enumerate(indexed)
        for j, (b, n_unique_b) in enumerate(probes)
        if 100 * len(a & b)
        >= threshold_percent * (len(a | b) + n_unique_a + n_unique_b)
    }
