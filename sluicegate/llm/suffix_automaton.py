"""Generalized suffix automaton that tracks the lowest owner (document id) of each substring.

Construction is online (Blumer et al., 1985). Sequences are inserted in ascending owner order, so
the owner recorded when a state is created is the lowest one containing that state's substrings.
"""

from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

from sluicegate.llm.ngram_counts import pack, unpack


@dataclass(frozen=True)
class SuffixAutomaton:
    """Suffix automaton stored as flat int64 arrays. State 0 is the root (the empty string).

    Attributes:
        lengths: Length of the longest substring in each state.
        links: Suffix link of each state, pointing to its longest suffix in a different state.
        owners: Lowest owner whose sequence contains each state's substrings.
        first_edges: CSR offset of each state's outgoing edges, followed by the total edge count.
        symbols: Symbol of each edge, sorted ascending within each state.
        targets: Target state of each edge.
    """

    lengths: np.ndarray
    links: np.ndarray
    owners: np.ndarray
    first_edges: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sequences: Iterable[tuple[int, np.ndarray]]) -> "SuffixAutomaton":
        """Build an automaton from ``(owner, symbols)`` pairs. Duplicate sequences add no states."""
        edges: list[dict[int, int]] = [{}]
        lengths, links, owners = [0], [-1], [0]

        def add_state(
            length: int, link: int, owner: int, out_edges: dict[int, int]
        ) -> int:
            lengths.append(length)
            links.append(link)
            owners.append(owner)
            edges.append(out_edges)
            return len(edges) - 1

        def get_or_clone_target(state: int, symbol: int) -> int:
            """Return the edge's target, cloning it if its length exceeds ``lengths[state] + 1``."""
            target = edges[state][symbol]
            if lengths[target] == lengths[state] + 1:
                return target
            clone = add_state(
                lengths[state] + 1, links[target], owners[target], {**edges[target]}
            )
            links[target] = clone
            while state >= 0 and edges[state].get(symbol) == target:
                edges[state][symbol] = clone
                state = links[state]
            return clone

        for owner, sequence in sorted(sequences, key=lambda pair: pair[0]):
            last = 0
            for symbol in sequence.tolist():
                if symbol in edges[last]:
                    last = get_or_clone_target(last, symbol)
                    continue
                state, last = last, add_state(lengths[last] + 1, 0, owner, {})
                while state >= 0 and symbol not in edges[state]:
                    edges[state][symbol] = last
                    state = links[state]
                if state >= 0:
                    links[last] = get_or_clone_target(state, symbol)

        out_degrees = np.fromiter(map(len, edges), np.int64)
        symbols = np.fromiter(chain.from_iterable(edges), np.int64)
        targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int64)
        order = np.lexsort((symbols, np.repeat(np.arange(len(edges)), out_degrees)))
        state_arrays = (
            np.array(values, dtype=np.int64) for values in (lengths, links, owners)
        )
        return cls(
            *state_arrays,
            np.append(0, np.cumsum(out_degrees)),
            symbols[order],
            targets[order]
        )

    def matching_statistics(self, sequence: np.ndarray, before: int) -> list[int]:
        """Return the length of the longest match ending at each position of ``sequence``.

        Only matches with an owner below ``before`` count. A suffix's lowest owner never exceeds
        that of the full string, so following suffix links finds these matches in linear time, as
        in the standard algorithm.
        """
        lengths, links, owners = map(
            memoryview, (self.lengths, self.links, self.owners)
        )
        edge_offsets, symbols, targets = map(
            memoryview, (self.first_edges, self.symbols, self.targets)
        )
        state, length, match_lengths = 0, 0, []
        for symbol in sequence.tolist():
            while True:
                end = edge_offsets[state + 1]
                edge = bisect_left(symbols, symbol, edge_offsets[state], end)
                if (
                    edge < end
                    and symbols[edge] == symbol
                    and owners[targets[edge]] < before
                ):
                    state, length = targets[edge], length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            match_lengths.append(length)
        return match_lengths

    def packed(self) -> list[bytes]:
        """Serialize and compress the automaton for storage in an ``array<binary>`` column."""
        alphabet, symbol_codes = np.unique(self.symbols, return_inverse=True)
        arrays_to_encode = (self.lengths, self.owners, self.first_edges, self.targets)
        deltas = (np.diff(values, prepend=0) for values in arrays_to_encode)
        return [
            pack(values) for values in (alphabet, symbol_codes, self.links, *deltas)
        ]

    @classmethod
    def unpacked(cls, packed: Iterable[pa.BinaryScalar]) -> "SuffixAutomaton":
        alphabet, symbol_codes, links, *deltas = (
            unpack(part).view(np.int64) for part in packed
        )
        lengths, owners, first_edges, targets = map(np.cumsum, deltas)
        return cls(lengths, links, owners, first_edges, alphabet[symbol_codes], targets)
