"""Tests for the conversation trie and radix tree. All conversations are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluicegate.llm import conversation_trie as tries
from sluicegate.llm.radix_tree import RadixTree
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, collect_rows

TURNS_DDL = "conv_id long, turn long, role string, text string"
NODE_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def brute_force(conversations):
    """Yield the expected ``NODE_COLUMNS`` rows by enumerating every conversation prefix.

    ``conversations`` maps each conversation ID to its list of (role, text) turns.
    """
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts, saved_tokens = Counter(), Counter()
    for prefix, ids in ids_by_prefix.items():
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_tokens[prefix[:depth]] += (len(ids) - 1) * n_words
    for prefix, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        node_stats = (
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_tokens[prefix],
        )
        yield ids[0], len(prefix), parent_id, *node_stats, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest()


def build_trie_rows(spark, rows, conv_ids=()):
    turns_df = spark.createDataFrame(rows, TURNS_DDL)
    turns_df = turns_df.withColumns(
        {name: F.lit("extra") for name in ("key", "step", "depth")}
    )
    conversations_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conv_ids], "conv_id long"
    )
    return collect_rows(
        tries.build_conversation_trie(turns_df, conversations_df)
        .with_end_digests()
        .select(NODE_COLUMNS)
    )


@given(
    st.lists(st.lists(st.sampled_from([b"aa", b"ab", b"\0b", b"\xff\0"]), max_size=5))
)
def test_radix_tree_yields_each_aligned_prefix_once_in_order(sequences):
    keys = [b"".join(chunks) for chunks in sequences]
    tree = RadixTree()
    for key in keys:
        tree.insert(key, [key])
    prefixes = {b"", *(key[:end] for key in keys for end in range(0, len(key) + 1, 2))}
    expected = [
        (len(p) // 2, p[-2:], [p] if p in keys else None) for p in sorted(prefixes)
    ]
    assert list(tree.aligned_prefixes(2)) == expected


@pytest.mark.parametrize(
    ("n_children", "capacity"),
    [(4, 4), (5, 16), (16, 16), (17, 48), (48, 48), (49, 256), (256, 256)],
)
def test_radix_tree_grows_node_capacity_and_compresses_paths(n_children, capacity):
    keys = [
        b"same" + bytes([n]) + b"end"
        for n in random.Random(0).sample(range(256), n_children)
    ]
    tree = RadixTree()
    for key in keys * 2:
        tree.insert(key, key)
    assert tree.layouts() == [4, capacity]
    assert [value for _, _, value in tree.aligned_prefixes(8)] == [None, *sorted(keys)]


@pytest.mark.parametrize("tree_turns", [12, 1 << 17], ids=["tiny ranges", "few ranges"])
def test_nodes_match_brute_force_with_skewed_prefixes(spark, monkeypatch, tree_turns):
    monkeypatch.setattr(tries, "TREE_TURNS", tree_turns)
    rng = random.Random(1)
    turn_pool = [
        (role, generate_text(n, n)) for role in ("user", "assistant") for n in (1, 3)
    ]
    conversations = {
        37 * n: rng.choices(turn_pool, k=rng.randrange(6)) for n in range(-200, 200)
    }
    for conv_id in list(conversations)[::3]:
        conversations[conv_id] = [
            ("system", "be brief"),
            *conversations[conv_id][: conv_id % 2 * 9],
        ]
    rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert_same_rows(
        build_trie_rows(spark, rows, conversations), brute_force(conversations)
    )


def test_edge_case_rows_match_brute_force(spark):
    long_text = generate_text("long", 60_000)
    rows = [
        *[
            (1, 5, "user", "b"),
            (1, None, None, None),
            (2, 0, "", ""),
            (2, 1, "user", "b"),
        ],
        *[(3, 0, "user", "a"), (3, 0, "user", "a"), (3, 0, "assistant", "z")],
        *[
            (4, 0, "us", "era"),
            (5, 0, "user", long_text),
            (6, 0, "user", long_text),
            (None, 0, "user", "a"),
        ],
    ]
    conversations = {
        **dict.fromkeys((1, 2), [("", ""), ("user", "b")]),
        **dict.fromkeys((5, 6), [("user", long_text)]),
        3: [("assistant", "z"), ("user", "a"), ("user", "a")],
        4: [("us", "era")],
        7: [],
    }
    assert_same_rows(
        build_trie_rows(spark, rows, [7, 7, 1, None]), brute_force(conversations)
    )


def test_deep_trie_does_not_hit_recursion_limit(spark):
    turns_df = spark.range(2, 40_000).selectExpr(
        "id % 2 AS conv_id", "id div 2 AS turn", "'user' AS role", "'two words' AS text"
    )
    nodes_df = tries.build_conversation_trie(turns_df).nodes
    assert nodes_df.count() == 20_000
    root = nodes_df.filter("depth = 0").first()
    assert (root.n_convs, root.n_leaves, root.saved_tokens) == (2, 1, 2 * 19_999)


@pytest.mark.parametrize("ids", [[], [3, 1]], ids=["no conversation", "no turn"])
def test_empty_turns_table(spark, ids):
    assert build_trie_rows(spark, [], ids) == list(brute_force(dict.fromkeys(ids, [])))
