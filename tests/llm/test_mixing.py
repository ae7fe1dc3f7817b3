from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluicegate.llm import mixing
from sluicegate.llm.flow import allocate_capped_shares, route
from sluicegate.llm.mixing import make_cyclic_weights, plan_mix
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    tokenize,
)
from tests.support import assert_same_rows, collect_rows


def count_words_by_source(mix):
    word_counts = Counter()
    for _, _, size, assigned_sources in collect_rows(mix.members):
        assert len(assigned_sources) <= 2
        for source in assigned_sources:
            word_counts[source] += size
    return word_counts


def test_redistributes_excess_until_no_share_exceeds_cap():
    shares = allocate_capped_shares(
        {"a": 3, "b": 1, "c": 2, "d": 0}, {"a": 10, "b": 99, "c": 55, "d": 9}, 100
    )
    assert shares == {"a": 10, "b": 35, "c": 55, "d": 0}


@given(
    st.lists(st.integers(1, 3), min_size=3, max_size=3),
    st.integers(0, 12),
    st.integers(0, 12),
)
def test_route_finds_min_cost_max_flow(sizes, quota_a, quota_b):
    def score_flow(only_a, shared_a, shared_b, only_b):
        usage = zip((only_a, shared_a + shared_b, only_b), sizes)
        cost = sum(
            -(-16 * token // size) for n, size in usage for token in range(1, n + 1)
        )
        return only_a + shared_a + shared_b + only_b, -cost

    best_score = max(
        score_flow(w, x, y, z)
        for w, x, y, z in product(*(range(2 * sizes[n] + 1) for n in (0, 1, 1, 2)))
        if w + x <= quota_a and y + z <= quota_b and x + y <= 2 * sizes[1]
    )
    flows = route(
        dict(zip([("a",), ("a", "b"), ("b",)], sizes)), {"a": quota_a, "b": quota_b}, 2
    )
    assert (
        score_flow(*(flows[p].get(source, 0) for p in flows for source in p))
        == best_score
    )


def test_mix_approximates_source_targets_and_is_deterministic(spark):
    sources = ["b", "a", "a", "É", None, "c", "a"]
    rows = [(n, generate_text(n, n % 40), sources[n % 7]) for n in range(700)] + [
        (700, None, "empty")
    ]
    docs_df = make_documents_df(spark, rows)
    mix = plan_mix(docs_df, make_cyclic_weights(3, 1, 2), budget=1.5)
    assert list(mix.targets) == ["a", "b", "c", "empty", "É", None]
    assert sum(mix.targets.values()) == pytest.approx(
        1.5 * sum(mix.source_sizes.values())
    )
    assert mix.targets["c"] == 2 * mix.source_sizes["c"]
    word_counts = count_words_by_source(mix)
    assert all(
        abs(word_counts[source] - target) <= 21
        for source, target in mix.targets.items()
    )

    rerun_mix = plan_mix(
        make_documents_df(spark, rows[::-1], 5),
        make_cyclic_weights(3, 1, 2),
        budget=1.5,
    )
    assert_same_rows(collect_rows(rerun_mix.members), collect_rows(mix.members))
    mixed_df = mix.apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    expected = [
        (doc_id,)
        for doc_id, _, _, assigned_sources in collect_rows(mix.members)
        for _ in assigned_sources
    ]
    assert_same_rows(collect_rows(mixed_df.select("doc_id")), expected)


def test_assigns_multi_source_documents_to_minimize_repetition(spark):
    rows = [
        (n, generate_text(n, 10), ("web", "web code", "code")[n % 3])
        for n in range(300)
    ]
    docs_df = make_documents_df(spark, [*rows, (300, "no source", None)])
    mix = plan_mix(docs_df, {"web": 1, "code": 2}, sources=F.split("source", " "))
    word_counts = count_words_by_source(mix)
    assert (
        abs(word_counts["web"] - 1000) <= 10 and abs(word_counts["code"] - 2000) <= 10
    )
    assert (
        sum(
            len(assigned_sources) != 1
            for *_, assigned_sources in collect_rows(mix.members)
        )
        <= 2
    )


def test_edge_case_rows_empty_table_and_pattern_limit(spark, monkeypatch):
    mix = plan_mix(make_documents_df(spark, make_edge_case_rows()), {None: 1}, budget=5)
    expected = [
        (doc_id, [None], len(tokenize(text)), [None, None])
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(collect_rows(mix.members), expected)
    empty_df = make_documents_df(spark, [])
    assert plan_mix(empty_df, make_cyclic_weights(1)).apply(empty_df).count() == 0
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 1)
    with pytest.raises(ValueError, match="combinations"):
        plan_mix(
            make_documents_df(spark, [(1, "x", "a"), (2, "y", "b")]),
            make_cyclic_weights(1),
        )
