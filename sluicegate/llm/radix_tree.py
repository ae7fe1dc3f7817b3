"""An adaptive radix tree of byte strings (Leis, Kemper and Neumann, 2013).

Each node branches on one byte and grows to a larger layout when it exceeds 4, 16 or 48 children.
Path compression collapses a non-branching sequence of bytes into the node at its end.
"""

from bisect import bisect_left
from collections.abc import Iterator


class _SortedSlots:
    """Node4 and Node16 layouts: parallel arrays of key bytes and children, sorted by byte."""

    __slots__ = ("bytes", "capacity", "nodes")

    def __init__(self, capacity: int = 4):
        self.capacity = capacity
        self.bytes = bytearray()
        self.nodes = []

    def get(self, byte: int) -> "_Node | None":
        slot = self.bytes.find(byte)
        return self.nodes[slot] if slot >= 0 else None

    def put(self, byte: int, node: "_Node") -> None:
        slot = bisect_left(self.bytes, byte)
        self.bytes.insert(slot, byte)
        self.nodes.insert(slot, node)

    def items(self) -> list[tuple[int, "_Node"]]:
        return list(zip(self.bytes, self.nodes))

    def next_larger(self) -> "_SortedSlots | _IndexedSlots":
        return _SortedSlots(16) if self.capacity == 4 else _IndexedSlots()


class _IndexedSlots:
    """Node48 layout: up to 48 children, with an index from each byte to its 1-based child slot."""

    __slots__ = ("nodes", "slots")
    capacity = 48

    def __init__(self):
        self.slots, self.nodes = bytearray(256), [None]

    def get(self, byte: int) -> "_Node | None":
        return self.nodes[self.slots[byte]]

    def put(self, byte: int, node: "_Node") -> None:
        self.slots[byte] = len(self.nodes)
        self.nodes.append(node)

    def items(self) -> list[tuple[int, "_Node"]]:
        return [
            (byte, self.nodes[slot]) for byte, slot in enumerate(self.slots) if slot
        ]

    def next_larger(self) -> "_DirectSlots":
        return _DirectSlots()


class _DirectSlots:
    """Node256 layout: an array of children indexed directly by byte."""

    __slots__ = ("nodes",)
    capacity = 256

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, byte: int) -> "_Node | None":
        return self.nodes[byte]

    def put(self, byte: int, node: "_Node") -> None:
        self.nodes[byte] = node

    def items(self) -> list[tuple[int, "_Node"]]:
        return [(byte, node) for byte, node in enumerate(self.nodes) if node]


class _Node:
    """The node for the prefix ``key[:depth]``. It has a value only if that prefix is a stored key."""

    __slots__ = ("children", "depth", "key", "n_children", "value")

    def __init__(self, key: bytes, depth: int, value: object):
        self.key = key
        self.depth = depth
        self.value = value
        self.children: _SortedSlots | _IndexedSlots | _DirectSlots | None = None
        self.n_children = 0

    def add(self, child: "_Node") -> None:
        if self.children is None:
            self.children = _SortedSlots()
        elif self.n_children == self.children.capacity:
            old_children, self.children = self.children, self.children.next_larger()
            for byte, node in old_children.items():
                self.children.put(byte, node)
        self.children.put(child.key[self.depth], child)
        self.n_children += 1

    def split(self, depth: int) -> None:
        """Split the compressed path at ``depth``, moving the value and children to a new child."""
        suffix_node = _Node(self.key, self.depth, self.value)
        suffix_node.children, suffix_node.n_children = self.children, self.n_children
        self.depth, self.value, self.children, self.n_children = depth, None, None, 0
        self.add(suffix_node)


class RadixTree:
    """A map from byte strings to non-None values. A key may be a prefix of another key."""

    def __init__(self):
        self._root = _Node(b"", 0, None)

    def insert(self, key: bytes, value: object) -> None:
        node, prefix_len = self._root, 0
        while True:
            prefix_len = _find_first_mismatch(
                node.key, key, prefix_len, min(node.depth, len(key))
            )
            if prefix_len < node.depth:
                node.split(prefix_len)
            if prefix_len == len(key):
                node.value = value
                return
            child = node.children and node.children.get(key[prefix_len])
            if not child:
                node.add(_Node(key, len(key), value))
                return
            node = child

    def aligned_prefixes(self, width: int) -> Iterator[tuple[int, bytes, object]]:
        """Yield each distinct prefix aligned to ``width``-byte units, in sorted order.

        Each item is (number of units, last unit, value), starting with the empty prefix. The value
        is None unless the prefix is a key. Branches inside a unit yield nothing, and a compressed
        path yields one prefix for each unit that it completes.
        """
        for node, parent_depth in self._nodes():
            for n_units in range(parent_depth // width + 1, node.depth // width + 1):
                end = n_units * width
                last_unit = node.key[max(end - width, 0) : end]
                yield n_units, last_unit, node.value if end == node.depth else None

    def layouts(self) -> list[int]:
        """Return the capacity of each inner node."""
        return [node.children.capacity for node, _ in self._nodes() if node.children]

    def _nodes(self) -> Iterator[tuple[_Node, int]]:
        """Yield each node with its parent's depth, in preorder."""
        stack = [(self._root, -1)]
        while stack:
            node, parent_depth = stack.pop()
            yield node, parent_depth
            if node.children:
                stack += [
                    (child, node.depth) for _, child in reversed(node.children.items())
                ]


def _find_first_mismatch(left: bytes, right: bytes, start: int, end: int) -> int:
    """Return the first index in ``[start, end)`` where the inputs differ, or ``end`` if none."""
    diff_bits = int.from_bytes(left[start:end]) ^ int.from_bytes(right[start:end])
    return end - (diff_bits.bit_length() + 7) // 8
