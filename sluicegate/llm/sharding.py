"""Shard records using a fixed number of virtual slots and a versioned slot-to-shard map.

A record's slot never changes. Rebalancing updates the map, so only records in reassigned slots have
to move.
"""

import heapq
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluicegate.filesystem import FileSystem
from sluicegate.llm.frames import temp_column_name

RECORD_OVERHEAD = 8
MAX_SLOTS = 1 << 20
# Shard keys: integer columns hashed to a slot. A map is valid only for the key it was built with.
ID_KEY = ("doc_id",)
ID_EPOCH_KEY = ("doc_id", "epoch")


def record_size(text: Column) -> Column:
    """Return the text's UTF-8 byte length (0 for null) plus the per-record overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("long")


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard assignment, with each slot's size in bytes at that time."""

    version: int
    n_shards: int
    shards: tuple[int, ...]
    slot_bytes: tuple[int, ...]

    def loads(self) -> list[int]:
        """Return the size of each shard in bytes."""
        loads = [0] * self.n_shards
        for shard, size in zip(self.shards, self.slot_bytes):
            loads[shard] += size
        return loads

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the slots that are assigned to a different shard than in ``previous``."""
        return [
            slot
            for slot, (a, b) in enumerate(zip(previous.shards, self.shards))
            if a != b
        ]

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Write this version to ``map_dir``. Fails if it already exists, to prevent lost updates."""
        slot_table = pa.table(
            {
                "slot": range(len(self.shards)),
                "shard": self.shards,
                "bytes": self.slot_bytes,
            }
        )
        df = spark.createDataFrame(slot_table).withColumn(
            "n_shards", F.lit(self.n_shards)
        )
        fs = FileSystem(spark, map_dir)
        staging_dir = f"{map_dir}/{temp_column_name('staged')}"
        df.coalesce(1).write.parquet(staging_dir)
        fs.rename(staging_dir, f"{map_dir}/version={self.version}")

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load a version (the latest by default), or return None if ``map_dir`` contains no map."""
        names = FileSystem(spark, map_dir).names(map_dir)
        versions = [
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        ]
        if not versions:
            return None
        version = max(versions) if version is None else version
        df = spark.read.parquet(f"{map_dir}/version={version}")
        columns = df.toArrow().sort_by("slot").to_pydict()
        return cls(
            version,
            columns["n_shards"][0],
            tuple(columns["shard"]),
            tuple(columns["bytes"]),
        )


def balance_shards(
    docs: DataFrame,
    map_dir: str,
    n_shards: int,
    n_slots: int = 8192,
    tolerance: float = 0.002,
    key: Sequence[str] = ID_KEY,
) -> SlotMap:
    """Compute the bytes per slot and save the next version of the slot map in ``map_dir``.

    The first version assigns slots greedily, largest first. Later versions keep the stored slot
    count and start from the latest assignment. They drain removed shards, then move slots from the
    largest shard to the smallest until the gap is at most ``tolerance`` times the mean shard size,
    or no slot is small enough to reduce it.
    """
    spark = docs.sparkSession
    latest = SlotMap.load(spark, map_dir)
    n_slots = len(latest.shards) if latest else n_slots
    if not 1 <= n_shards <= n_slots <= MAX_SLOTS:
        raise ValueError(f"Expected 1 <= n_shards <= n_slots <= {MAX_SLOTS}")
    sizes = docs.groupBy(_hash_to_slot(key, n_slots).alias("slot")).agg(
        F.sum(record_size(F.col("text")))
    )
    bytes_by_slot = dict(sizes.collect())
    slot_bytes = [bytes_by_slot.get(slot, 0) for slot in range(n_slots)]
    shards = _rebalance_slots(
        latest.shards if latest else (), slot_bytes, n_shards, tolerance
    )
    new_map = SlotMap(
        latest.version + 1 if latest else 1, n_shards, shards, tuple(slot_bytes)
    )
    new_map.save(spark, map_dir)
    return new_map


def with_epoch(docs: DataFrame) -> DataFrame:
    """Add an ``epoch`` column that numbers rows with the same id and text, starting from 0."""
    duplicate_window = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(
        "doc_id"
    )
    return docs.withColumn("epoch", F.row_number().over(duplicate_window) - 1)


def with_shard(
    docs: DataFrame, slot_map: SlotMap, key: Sequence[str] = ID_KEY
) -> DataFrame:
    """Add or replace the ``virtual_slot`` and ``shard`` columns, without a shuffle.

    The slot depends only on the hash of ``key``, so duplicate texts are spread across shards,
    editing a text does not move its row, and rows with equal or null keys are colocated.
    """
    with_slot = docs.withColumn(
        "virtual_slot", _hash_to_slot(key, len(slot_map.shards))
    )
    return with_slot.withColumn(
        "shard", _array_literal(slot_map.shards)[F.col("virtual_slot")].cast("int")
    )


def with_position(
    docs: DataFrame, slot_map: SlotMap, key: Sequence[str] = ID_KEY
) -> DataFrame:
    """Apply ``with_shard`` and add ``position``, a contiguous 0-based row index within each shard.

    Rows are ordered by slot, key and text (if present), and duplicate rows get distinct positions.
    The window is partitioned by slot, so a whole shard never has to be sorted at once. Empty input
    gives an empty result.
    """
    sharded = with_shard(docs, slot_map, key)
    slot_counts = dict(sharded.groupBy("virtual_slot").count().collect())
    shard_counts = [0] * slot_map.n_shards
    offsets = []
    for slot, shard in enumerate(slot_map.shards):
        offsets.append(shard_counts[shard])
        shard_counts[shard] += slot_counts.get(slot, 0)
    sort_columns = [name for name in (*key, "text") if name in docs.columns]
    rank = F.row_number().over(
        Window.partitionBy("virtual_slot").orderBy(*sort_columns)
    )
    return sharded.withColumn(
        "position", _array_literal(offsets)[F.col("virtual_slot")] + rank - 1
    )


def _hash_to_slot(key: Sequence[str], n_slots: int) -> Column:
    key_hash = F.xxhash64(*(F.col(name).cast("long") for name in key))
    return F.pmod(key_hash, F.lit(n_slots)).cast("int")


def _array_literal(values: tuple[int, ...] | list[int]) -> Column:
    """Build an array literal from a single string to keep the query plan small."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _rebalance_slots(
    previous_shards: tuple[int, ...],
    slot_bytes: list[int],
    n_shards: int,
    tolerance: float,
) -> tuple[int, ...]:
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    unassigned = []
    for slot, size in enumerate(slot_bytes):
        has_valid_shard = previous_shards and previous_shards[slot] < n_shards
        (shard_slots[previous_shards[slot]] if has_valid_shard else unassigned).append(
            (size, slot)
        )

    def compute_load(shard: int) -> int:
        return sum(size for size, _ in shard_slots[shard])

    # Assign currently empty slots round-robin so that future records are spread evenly.
    load_heap = [(compute_load(shard), shard) for shard in range(n_shards)]
    heapq.heapify(load_heap)
    for size, slot in sorted(unassigned, reverse=True):
        if size:
            min_load, shard = load_heap[0]
            heapq.heapreplace(load_heap, (min_load + size, shard))
        else:
            shard = slot % n_shards
        shard_slots[shard].append((size, slot))

    loads = [compute_load(shard) for shard in range(n_shards)]
    while True:
        largest, smallest = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[largest] - loads[smallest]
        movable = sorted(entry for entry in shard_slots[largest] if 0 < entry[0] < gap)
        if gap <= tolerance * sum(loads) / n_shards or not movable:
            break
        size, slot = movable[min(bisect_left(movable, (gap // 2, 0)), len(movable) - 1)]
        shard_slots[largest].remove((size, slot))
        shard_slots[smallest].append((size, slot))
        loads[largest], loads[smallest] = loads[largest] - size, loads[smallest] + size
    shard_by_slot = {
        slot: shard for shard, entries in enumerate(shard_slots) for _, slot in entries
    }
    return tuple(shard_by_slot[slot] for slot in range(len(slot_bytes)))
