"""Top-k search of a candidate block for many anchors, pruned using a spanning tree of the anchors.

By the Cauchy-Schwarz inequality, a candidate's inner products with two anchors differ by at most
its norm times the distance between them. Its score bounds for one anchor therefore give bounds for
the next, and traversing a minimum spanning tree keeps those distances as small as possible.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# The root of every tree is the zero vector, against which all candidates score 0.
ROOT = -1

# Tolerance added to the bounds at each tree edge, well above any floating-point error.
_EPSILON = 1e-9


@dataclass(frozen=True)
class AnchorSearchResult:
    """One anchor's top-k row indices and scores per window, and the number of rows scored."""

    anchor: int
    best: list[tuple[np.ndarray, np.ndarray]]
    n_scored: int


def build_spanning_tree(anchors: np.ndarray) -> dict[int, list[int]]:
    """Map ``ROOT`` and each anchor to its children, largest subtree first (Prim's algorithm)."""
    points = anchors.astype(np.float64)
    sq_norms = np.einsum("ij,ij->i", points, points)
    parents = np.full(len(points), ROOT)
    min_sq_dists = sq_norms.copy()
    unvisited = np.ones(len(points), dtype=bool)
    visit_order = []
    for _ in range(len(points)):
        nearest = int(min_sq_dists.argmin())
        visit_order.append(nearest)
        unvisited[nearest], min_sq_dists[nearest] = False, np.inf
        sq_dists = sq_norms - 2 * (points @ points[nearest]) + sq_norms[nearest]
        is_closer = unvisited & (sq_dists < min_sq_dists)
        parents[is_closer], min_sq_dists[is_closer] = nearest, sq_dists[is_closer]

    subtree_sizes = dict.fromkeys([ROOT, *visit_order], 1)
    for anchor in reversed(visit_order):
        subtree_sizes[parents[anchor]] += subtree_sizes[anchor]
    children: dict[int, list[int]] = {anchor: [] for anchor in subtree_sizes}
    for anchor in sorted(visit_order, key=subtree_sizes.get, reverse=True):
        children[parents[anchor]].append(anchor)
    return children


def search_windows(
    anchors: np.ndarray,
    candidates: np.ndarray,
    windows: Sequence[Sequence[tuple[int, int]]],
    get_eligible_mask: Callable[[int], np.ndarray],
    k: int,
) -> Iterator[AnchorSearchResult]:
    """Yield the top ``k`` eligible candidates in each ``(low, high)`` score window of each anchor.

    Vectors are rows of integers, scores are exact, and ties go to the lower row index. A candidate
    is scored only if its bounds overlap a window; otherwise its widened bounds propagate to the
    children. The largest subtree is visited last, so only O(log n) bound arrays are held at once.
    """
    points = np.vstack([anchors, np.zeros(anchors.shape[1])])
    norms = np.linalg.norm(candidates.astype(np.float64), axis=1)
    max_anchor_norm = np.linalg.norm(points, axis=1).max()
    score_dtype = (
        np.int64 if max_anchor_norm * norms.max(initial=0) < 2.0**62 else object
    )
    children = build_spanning_tree(anchors)

    root_scores = np.zeros(len(candidates))
    stack = [(anchor, ROOT, root_scores, root_scores) for anchor in children[ROOT]]
    while stack:
        anchor, parent, lower, upper = stack.pop()
        margin = (
            np.linalg.norm(points[anchor] - points[parent]) + _EPSILON * max_anchor_norm
        ) * norms
        lower, upper, is_eligible = (
            lower - margin,
            upper + margin,
            get_eligible_mask(anchor),
        )

        overlaps = np.zeros(len(candidates), dtype=bool)
        for low, high in windows[anchor]:
            # Candidates guaranteed to be in the window raise the minimum score for the top k.
            in_window_bounds = lower[is_eligible & (lower >= low) & (upper <= high)]
            cutoff = (
                np.partition(in_window_bounds, -k)[-k]
                if len(in_window_bounds) >= k
                else low
            )
            overlaps |= (upper >= cutoff) & (lower <= high)
        rows = np.flatnonzero(is_eligible & overlaps)
        scores = candidates[rows] @ anchors[anchor].astype(score_dtype)
        lower[rows] = upper[rows] = scores

        top_k = [
            _top_k_in_window(rows, scores, low, high, k)
            for low, high in windows[anchor]
        ]
        yield AnchorSearchResult(anchor, top_k, len(rows))
        stack += [(child, anchor, lower, upper) for child in children[anchor]]


def _top_k_in_window(
    rows: np.ndarray, scores: np.ndarray, low: int, high: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    in_window = (scores >= low) & (scores <= high)
    rows = rows[in_window]
    scores = scores[in_window].astype(np.int64)
    if len(scores) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        rows = rows[meets_cutoff]
        scores = scores[meets_cutoff]
    top_indices = np.argsort(~scores, kind="stable")[:k]
    return rows[top_indices], scores[top_indices]
