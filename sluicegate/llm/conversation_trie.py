"""Build a trie of conversation turns to find shared prompts and measure prefix caching savings.

Each turn is encoded as a fixed-width big-endian id, and a conversation's key is the concatenation
of its turn ids, so sorting keys by bytes gives a pre-order traversal of the trie. The distinct keys
are range-partitioned evenly, regardless of shared prefixes, and one task builds an adaptive radix
tree for each range.

Each tree also receives the boundary keys immediately before and after its range. Only nodes on the
paths to those keys can appear in other trees, and their partial aggregates are merged afterwards.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicegate.llm.batches import iter_rows
from sluicegate.llm.frames import skew_aware_join, word_count
from sluicegate.llm.radix_tree import RadixTree
from sluicegate.session import Workspace, materialize, shuffle_partition_count

# Target total number of turns across the keys of one radix tree.
TREE_TURNS = 1 << 17

# A turn id is a digest of the role and text, followed by the text's word count.
_DIGEST_BYTES, _COUNT_BYTES = 16, 4
_MIN_TREE_KEYS = 16
_IDS_PER_PART_BITS = 12
_BEFORE, _INSIDE, _AFTER = -1, 0, 1
_SUM_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
_NODE_SCHEMA = pa.schema(
    {"node_id": pa.binary(), "parent_id": pa.binary(), "is_partial": pa.bool_()}
    | dict.fromkeys(
        ("conv_id", "depth", "parent_conv_id", "n_words", *_SUM_COLUMNS), pa.int64()
    )
)
_NODE_SCHEMA_DDL = "node_id binary, parent_id binary, is_partial boolean, " + ", ".join(
    f"{name} long" for name in _NODE_SCHEMA.names[3:]
)


@dataclass(frozen=True)
class ConversationTrie:
    """A trie with one node per distinct turn prefix, whose members are the conversations sharing it.

    Attributes:
        nodes: ``node_id``, ``parent_id``, ``depth`` (0 for the root), ``conv_id`` (smallest member
            id), ``parent_conv_id``, ``n_words`` (word count of the last turn), ``n_convs`` (member
            count), ``n_ends`` (members that end at this node) and ``n_children``. ``n_leaves`` and
            ``saved_tokens`` (``n_words * (n_convs - 1)`` per node) are summed over the subtree,
            including the node itself.
        ends: Mapping from each ``conv_id`` to the ``node_id`` of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a digest of the conversation ids ending at each.

        The ids are sorted ascending and comma-separated. Hashing is order-dependent, so the ids of
        a heavily duplicated conversation are serialized in parts by many tasks, then streamed
        through a single task one batch at a time.
        """
        part = F.shiftright("conv_id", _IDS_PER_PART_BITS).alias("part")
        ids = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        parts = self.ends.groupBy("node_id", part).agg(ids.alias("ids"))
        sorted_parts = parts.repartition("node_id").sortWithinPartitions(
            "node_id", "part"
        )
        digests = sorted_parts.mapInArrow(
            _digest_end_nodes, "node_id binary, ends_sha256 string"
        )
        digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
        return self.nodes.join(digests, "node_id", "left").withColumn(
            "ends_sha256", digest
        )


def build_conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> ConversationTrie:
    """Build a trie from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are compared by a SHA-256 digest of role and text, truncated to 128 bits, with nulls
    treated as empty strings. They are ordered by ``turn`` (nulls first), then by role and digest.
    Duplicate rows count as separate turns. Ids in ``conversations`` are included even if they have
    no turns, in which case they end at the root.

    Rows with a null ``conv_id`` are dropped and extra columns are ignored. If there are no
    conversations, the trie has no nodes. Text is never shuffled, regardless of its length. Each
    conversation becomes one key of 20 bytes per turn, which must fit in a single task's memory.
    """
    with Workspace(turns.sparkSession) as workspace:
        keys = materialize(
            _build_conversation_keys(turns, conversations), "conversation-keys"
        )
        distinct_keys = keys.groupBy("key").agg(
            F.min("conv_id").alias("first"), F.count("*").alias("n")
        )
        key_ranges = _range_partition_keys(
            materialize(distinct_keys, "distinct-keys")
        ).groupBy("range")
        range_nodes = materialize(
            key_ranges.applyInArrow(_build_range_nodes, _NODE_SCHEMA_DDL), "range-nodes"
        )

        shared_nodes = (
            range_nodes.filter("is_partial")
            .groupBy("node_id", "parent_id", "depth", "n_words")
            .agg(
                F.min("conv_id").alias("conv_id"),
                *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            )
        )
        shared_nodes = materialize(shared_nodes, "shared-nodes")
        nodes = range_nodes.filter("not is_partial").unionByName(
            shared_nodes, allowMissingColumns=True
        )
        parents = shared_nodes.selectExpr(
            "node_id AS parent_id", "conv_id AS first_of_all"
        )
        nodes = skew_aware_join(nodes, parents, "parent_id", "left").select(
            "node_id",
            "parent_id",
            "depth",
            "conv_id",
            F.coalesce("first_of_all", "parent_conv_id").alias("parent_conv_id"),
            "n_words",
            *_SUM_COLUMNS,
        )
        ends = keys.select("conv_id", _truncated_sha256(F.col("key")).alias("node_id"))
        return ConversationTrie(
            workspace.keep(nodes, "trie-nodes"), workspace.keep(ends, "trie-ends")
        )


def _truncated_sha256(value: Column) -> Column:
    return F.unhex(F.left(F.sha2(value, 256), F.lit(2 * _DIGEST_BYTES)))


def _build_conversation_keys(
    turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    payload = F.concat_ws(":", F.octet_length(role), role, text)
    n_words = F.unhex(F.lpad(F.hex(word_count(text)), 2 * _COUNT_BYTES, "0"))
    turn_struct = F.struct(
        "turn",
        role.alias("role"),
        F.concat(_truncated_sha256(payload), n_words).alias("id"),
    )
    encoded_turns = turns.select(conv_id, turn_struct.alias("step"))
    if conversations is not None:
        encoded_turns = encoded_turns.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    turn_ids = F.transform(
        F.sort_array(F.collect_list("step")), lambda turn: F.hex(turn["id"])
    )
    key = F.unhex(F.array_join(turn_ids, "")).alias("key")
    return (
        encoded_turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(key)
    )


def _range_partition_keys(keys: DataFrame) -> DataFrame:
    """Assign each key a ``range`` and copy boundary keys to adjacent ranges, tagged by ``side``."""
    n_keys, n_bytes = keys.agg(
        F.count("*"), F.sum(F.length("key").cast("long"))
    ).first()
    n_turns = (n_bytes or 0) / (_DIGEST_BYTES + _COUNT_BYTES)
    parallelism = min(
        shuffle_partition_count(keys.sparkSession), n_keys // _MIN_TREE_KEYS
    )
    n_ranges = max(1, parallelism, math.ceil(n_turns / TREE_TURNS))
    # Each range ends at a sampled key, so only trailing ranges can be empty.
    partitioned = keys.repartitionByRange(n_ranges, "key").withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize(
        partitioned.withColumn("side", F.lit(_INSIDE)), "key-ranges"
    )
    bounds = partitioned.groupBy("range").agg(
        F.min("key").alias("low"), F.max("key").alias("high")
    )
    boundary_keys = bounds.selectExpr(
        f"stack(2, range + 1, high, {_BEFORE}, range - 1, low, {_AFTER}) AS (range, key, side)"
    )
    return partitioned.unionByName(boundary_keys, allowMissingColumns=True)


@dataclass(slots=True)
class _Prefix:
    """A trie node's aggregates within one range. Only the first range containing it counts it."""

    parent: "_Prefix | None"
    node_id: bytes
    depth: int
    n_words: int
    conv_id: int | None = None
    n_convs: int = 0
    n_ends: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    is_leaf: bool = True
    began_before: bool = False
    goes_on_after: bool = False

    @property
    def parent_id(self) -> bytes | None:
        return self.parent and self.parent.node_id

    @property
    def parent_conv_id(self) -> int | None:
        return self.parent and self.parent.conv_id

    @property
    def is_partial(self) -> bool:
        return self.began_before or self.goes_on_after

    def complete(self) -> None:
        """Finalize this node's aggregates and roll them up to its parent. Call on children first."""
        is_counted = int(self.n_convs > 0 and not self.began_before)
        self.n_leaves += is_counted * self.is_leaf
        self.saved_tokens += (self.n_convs - is_counted) * self.n_words
        if parent := self.parent:
            parent.is_leaf = False
            parent.began_before |= self.began_before
            parent.goes_on_after |= self.goes_on_after
            if self.n_convs and (not parent.n_convs or self.conv_id < parent.conv_id):
                parent.conv_id = self.conv_id
            parent.n_convs += self.n_convs
            parent.n_children += is_counted
            parent.n_leaves += self.n_leaves
            parent.saved_tokens += self.saved_tokens


def _build_range_nodes(keys: pa.Table) -> pa.Table:
    tree = RadixTree()
    for row in keys.to_pylist():
        tree.insert(row["key"], row)

    prefixes: list[_Prefix] = []
    path = [(None, hashlib.sha256())]
    for depth, turn_id, terminal_row in tree.aligned_prefixes(
        _DIGEST_BYTES + _COUNT_BYTES
    ):
        parent, digest = path[depth]
        digest = digest.copy()
        digest.update(turn_id)
        n_words = int.from_bytes(turn_id[_DIGEST_BYTES:])
        prefix = _Prefix(parent, digest.digest()[:_DIGEST_BYTES], depth, n_words)
        if terminal_row:
            prefix.conv_id = terminal_row["first"]
            prefix.n_convs = prefix.n_ends = terminal_row["n"] or 0
            prefix.began_before = terminal_row["side"] == _BEFORE
            prefix.goes_on_after = terminal_row["side"] == _AFTER
        path[depth + 1 :] = [(prefix, digest)]
        prefixes.append(prefix)

    for prefix in reversed(prefixes):
        prefix.complete()
    in_range = [prefix for prefix in prefixes if prefix.n_convs]
    return pa.table(
        {name: [getattr(p, name) for p in in_range] for name in _NODE_SCHEMA.names},
        _NODE_SCHEMA,
    )


def _digest_end_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(parts: Iterator[dict]) -> str:
        digest = hashlib.sha256(next(parts)["ids"].as_buffer())
        for part in parts:
            digest.update(b",")
            digest.update(part["ids"].as_buffer())
        return digest.hexdigest()

    nodes = groupby(iter_rows(batches), key=lambda part: part["node_id"].as_py())
    digests = (
        {"node_id": node_id, "ends_sha256": compute_digest(parts)}
        for node_id, parts in nodes
    )
    while rows := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(rows)
