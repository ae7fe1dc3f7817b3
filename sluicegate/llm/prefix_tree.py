"""Prefix-tree similarity join of two small collections of sorted sets, run within a single task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np


@dataclass
class SortedSet:
    """A set of ``size`` elements. ``tokens`` lists, ascending, those that other sets may share."""

    size: int
    tokens: np.ndarray


@dataclass
class _Node:
    """A run of tokens shared by all sets in a subtree, with the bounds used to prune it."""

    run: np.ndarray
    ending: list[int]
    children: list["_Node"]
    smallest_size: int
    longest_rest: int


def _build_subtree(sets: list[SortedSet], set_ids: list[int], depth: int) -> _Node:
    """Build the subtree for lexicographically sorted sets with a common prefix of ``depth`` tokens."""
    first = sets[set_ids[0]].tokens[depth:]
    last = sets[set_ids[-1]].tokens[depth:]
    min_length = min(len(first), len(last))
    mismatches = np.flatnonzero(first[:min_length] != last[:min_length])
    end = depth + int(mismatches[0] if len(mismatches) else min_length)
    longer_ids = [set_id for set_id in set_ids if len(sets[set_id].tokens) > end]
    branches = groupby(longer_ids, key=lambda set_id: sets[set_id].tokens[end])
    return _Node(
        run=first[: end - depth],
        ending=set_ids[: len(set_ids) - len(longer_ids)],
        children=[_build_subtree(sets, list(branch), end) for _, branch in branches],
        smallest_size=min(sets[set_id].size for set_id in set_ids),
        longest_rest=max(len(sets[set_id].tokens) for set_id in set_ids) - end,
    )


def find_similar_sets(
    indexed_sets: list[SortedSet], probes: list[SortedSet], percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (set index, matching probe indices, overlap sizes) for the indexed sets.

    A probe matches a set if their Jaccard similarity is at least ``percent`` percent.

    All probes traverse the tree together, so the overlap with a node's tokens is computed once for
    its whole subtree. A probe is pruned from a subtree when it could not reach the threshold even
    if all remaining tokens matched.
    """
    if not indexed_sets or not probes:
        return
    all_sets = [*indexed_sets, *probes]
    vocab, ranks = np.unique(
        np.concatenate([s.tokens for s in all_sets]), return_inverse=True
    )
    encoded = np.split(ranks, np.cumsum([len(s.tokens) for s in all_sets])[:-1])
    sets = [SortedSet(s.size, tokens) for s, tokens in zip(indexed_sets, encoded)]
    order = sorted(
        range(len(sets)), key=lambda i: sets[i].tokens.astype(">u8").tobytes()
    )

    probe_sizes = np.array([probe.size for probe in probes])
    lengths = np.array([len(probe.tokens) for probe in probes])
    probe_ids = np.repeat(np.arange(len(probes)), lengths)
    token_ids = np.concatenate(encoded[len(sets) :])
    has_token = np.zeros((len(vocab), len(probes)), dtype=bool)
    has_token[token_ids, probe_ids] = True
    flat_keys = probe_ids * len(vocab) + token_ids
    probe_ends = np.cumsum(lengths)

    def meets_threshold(
        overlap: np.ndarray, size: int, active: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= percent * (size + probe_sizes[active] - overlap)

    stack = [
        (
            _build_subtree(sets, order, 0),
            np.arange(len(probes)),
            np.zeros(len(probes), np.int64),
        )
    ]
    while stack:
        node, active, overlap = stack.pop()
        if len(node.run):
            overlap = overlap + has_token[node.run][:, active].sum(axis=0)
            cursors = np.searchsorted(
                flat_keys, active * len(vocab) + node.run[-1], side="right"
            )
            max_overlap = overlap + np.minimum(
                probe_ends[active] - cursors, node.longest_rest
            )
            can_match = meets_threshold(max_overlap, node.smallest_size, active)
            active, overlap = active[can_match], overlap[can_match]
        if len(active):
            for set_id in node.ending:
                is_similar = meets_threshold(overlap, sets[set_id].size, active)
                yield set_id, active[is_similar], overlap[is_similar]
            stack.extend((child, active, overlap) for child in node.children)
