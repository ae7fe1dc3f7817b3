"""Min-cost flow from membership patterns to source quotas, with a convex repetition cost."""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

Pattern = tuple[Hashable, ...]

STEPS_PER_EPOCH = 16


def allocate_capped_shares(
    weights: Mapping[Hashable, float], caps: Mapping[Hashable, int], total: float
) -> dict[Hashable, float]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other sources."""
    shares = dict.fromkeys(weights, 0.0)
    remaining = Fraction(total)
    active_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    remaining_weight = sum(active_weights.values())
    for source in sorted(active_weights, key=lambda s: caps[s] / active_weights[s]):
        share = min(
            Fraction(caps[source]),
            remaining * active_weights[source] / remaining_weight,
        )
        shares[source] = float(share)
        remaining = remaining - share
        remaining_weight = remaining_weight - active_weights[source]
    return shares


def route(
    sizes: Mapping[Pattern, int], quotas: Mapping[Hashable, int], max_epochs: int
) -> dict[Pattern, dict[Hashable, int]]:
    """Compute how many tokens each pattern allocates to each of its sources.

    The flow fills as much of the quotas as ``max_epochs`` passes over each pattern allow. The cost
    per token rises with the pattern's usage, in ``STEPS_PER_EPOCH`` steps per epoch, and the result
    is a min-cost max-flow.

    Uses the successive shortest path algorithm. Only a pattern's supply arc has a cost, so the
    shortest paths are those that start in the cheapest step with remaining capacity.
    """
    flows: dict[Hashable, dict[Pattern, int]] = defaultdict(lambda: defaultdict(int))
    demand = defaultdict(int, quotas)
    used = dict.fromkeys(sizes, 0)
    blocked: set[Pattern] = set()
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        for pattern, size in sizes.items():
            supply = size * step // STEPS_PER_EPOCH
            while used[pattern] < supply and pattern not in blocked:
                path = _find_augmenting_path(pattern, flows, demand, blocked)
                if path:
                    used[pattern] += _push_flow(
                        path, supply - used[pattern], flows, demand
                    )
    return {
        pattern: {
            source: flows[source][pattern]
            for source in pattern
            if flows[source][pattern]
        }
        for pattern in sizes
    }


def _find_augmenting_path(
    start: Pattern, flows: dict, demand: dict, blocked: set[Pattern]
) -> list[tuple[Pattern, Hashable]]:
    """Find a path to an unmet quota by BFS. Each arc frees the next pattern to serve another source.

    If no path exists, later flow cannot create one, so all visited patterns are marked as blocked.
    """
    paths = {start: []}
    queue = deque([start])
    visited_sources = set()
    while queue:
        pattern = queue.popleft()
        for source in pattern:
            if demand[source] > 0:
                return [*paths[pattern], (pattern, source)]
        for source in (source for source in pattern if source not in visited_sources):
            visited_sources.add(source)
            for next_pattern, flow in flows[source].items():
                if flow and next_pattern not in paths and next_pattern not in blocked:
                    paths[next_pattern] = [*paths[pattern], (pattern, source)]
                    queue.append(next_pattern)
    blocked.update(paths)
    return []


def _push_flow(
    path: list[tuple[Pattern, Hashable]], supply: int, flows: dict, demand: dict
) -> int:
    reverse_arcs = [
        (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
    ]
    target = path[-1][1]
    amount = min(
        supply,
        demand[target],
        *(flows[source][pattern] for pattern, source in reverse_arcs)
    )
    for pattern, source in path:
        flows[source][pattern] += amount
    for pattern, source in reverse_arcs:
        flows[source][pattern] -= amount
    demand[target] -= amount
    return amount
