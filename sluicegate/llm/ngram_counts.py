"""Corpus-wide counts of word n-grams, joined back to the positions where the n-grams occur.

One row per n-gram would make the shuffle many times larger than the corpus. Instead, documents are
stored in blocks of about a million words, and each block emits its pre-aggregated n-gram counts as
one packed array per hash partition. N-grams are identified by a 64-bit hash.

A block is split into at most ``FAN_OUT`` arrays, so that they do not become tiny. A corpus that
needs more partitions uses tree aggregation: subtotals of about ``FAN_OUT`` arrays are repartitioned,
and the totals are propagated back down the tree. This bounds every group's size, even for hot keys.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicegate.llm.batches import (
    hashes_of,
    concat_ranges,
    iter_rows,
    run_start_mask,
    split_batches,
    split_words,
)
from sluicegate.llm.frames import materialize_precompressed, select_id_and_text
from sluicegate.session import materialize, shuffle_partition_count

BLOCK_BYTES = 6 << 20
PARTITION_WORDS = 1 << 20
FAN_OUT = 1024

_BLOCK_SCHEMA = "block long, n_words long, doc_ids array<{}>, lengths binary, hashes binary, words binary"
_NGRAM_SCHEMA = "part long, block long, keys binary, counts binary"
_COUNT_TABLE_SCHEMA = "id long, known binary, totals binary"


def pack(values: np.ndarray) -> bytes:
    """Split 64-bit integers into byte planes and compress each plane separately."""
    planes = values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
    return b"".join(_compress_byte_plane(plane.tobytes()) for plane in planes)


def _compress_byte_plane(data: bytes) -> bytes:
    compressed = zstandard.compress(data, 1)
    return len(compressed).to_bytes(4, "little") + compressed


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    data, planes, start = packed.as_py(), [], 0
    while start < len(data):
        end = start + 4 + int.from_bytes(data[start : start + 4], "little")
        planes.append(
            np.frombuffer(zstandard.decompress(data[start + 4 : end]), dtype=np.uint8)
        )
        start = end
    return np.stack(planes, axis=1).view("<u8").ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(packed: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(unpack(packed))


@dataclass
class Block:
    """A batch of complete documents, stored as one flat array of word hashes."""

    doc_ids: pa.Array
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def read(cls, rows: pa.RecordBatch | pa.Table, row: int = 0) -> "Block":
        words = unpack(rows["hashes"][row])[unpack(rows["words"][row]).view(np.int64)]
        return cls(
            rows["doc_ids"][row].values,
            unpack(rows["lengths"][row]).view(np.int64),
            words,
        )

    def owners(self) -> np.ndarray:
        """Return the index of each word's document within the block."""
        return np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its document."""
        return concat_ranges(np.zeros_like(self.lengths), self.lengths)

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the ``n`` words ending at each word, or fewer at a document's start."""
        doc_starts = (np.cumsum(self.lengths) - self.lengths)[self.lengths > 0]
        keys = np.zeros_like(self.words)
        for _ in range(n):
            keys = np.roll(keys, 1)
            keys[doc_starts] = 0
            keys ^= keys >> np.uint64(29)
            keys *= np.uint64(0x9E3779B97F4A7C15)
            keys += self.words
        return keys


@dataclass
class Occurrences:
    """N-gram occurrences, sorted by hash and then by document."""

    order: np.ndarray
    keys: np.ndarray
    owners: np.ndarray
    new_key: np.ndarray
    new_owner: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, doc_indices: np.ndarray) -> "Occurrences":
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        doc_indices = doc_indices[order]
        new_key = run_start_mask(keys)
        return cls(
            order, keys, doc_indices, new_key, new_key | run_start_mask(doc_indices)
        )


BlockCounts = Callable[[Block], tuple[np.ndarray, np.ndarray]]


class Corpus:
    """Documents materialized as blocks of words in shared storage. Null text has no words.

    ``id_expr``, an expression over ``doc_id`` and ``text``, replaces the document id if given.
    With ``fold_case``, A to Z are lowercased.
    """

    def __init__(
        self, docs: DataFrame, id_expr: Column | None = None, fold_case: bool = True
    ):
        texts = select_id_and_text(docs)
        if id_expr is not None:
            texts = texts.withColumn("doc_id", id_expr)
        schema = _BLOCK_SCHEMA.format(texts.schema["doc_id"].dataType.simpleString())
        blocks = texts.mapInArrow(partial(_to_blocks, fold_case=fold_case), schema)
        self._blocks = materialize_precompressed(blocks, "word-blocks")
        self.n_words = self._blocks.agg(F.sum("n_words")).first()[0] or 0
        target_partitions = max(
            4 * shuffle_partition_count(docs.sparkSession),
            self.n_words // PARTITION_WORDS,
        )
        self._partitions = min(target_partitions, FAN_OUT)

    def explode(self, count_block: BlockCounts) -> DataFrame:
        """Return each block's sorted distinct hashes and their counts, split into hash partitions."""
        partitions = self._partitions

        def explode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    keys, counts = count_block(Block.read(batch, row))
                    yield _partition_counts(
                        batch["block"][row].as_py(), keys, counts, partitions
                    )

        return self._blocks.mapInArrow(explode_blocks, _NGRAM_SCHEMA)

    def join_counts(self, count_block: BlockCounts) -> DataFrame:
        """Build the corpus-wide count table and look up each block's n-grams in it."""
        return self._join(self.explode(count_block), self._partitions)

    def _join(self, grams: DataFrame, partitions: int) -> DataFrame:
        n_salts = max(1, self.n_words // (partitions * PARTITION_WORDS))
        salt = F.pmod(F.xxhash64("block"), F.lit(n_salts))
        groups = grams.withColumn("group", F.col("part") * n_salts + salt).groupBy(
            "group"
        )
        if n_salts == 1:
            # N-grams that occur once are omitted from the table; lookups default to 1.
            count_table = groups.applyInArrow(
                lambda group: _sum_counts(group, least=2), _COUNT_TABLE_SCHEMA
            )
        else:
            subtotals = groups.applyInArrow(
                lambda group: _sum_counts(group, least=1), _COUNT_TABLE_SCHEMA
            )
            subtotals = materialize(subtotals, "ngram-subtotals")
            next_partitions = partitions * min(n_salts, FAN_OUT)
            totals = self._join(
                subtotals.mapInArrow(
                    partial(_repartition_counts, n=next_partitions), _NGRAM_SCHEMA
                ),
                next_partitions,
            )
            cogrouped = subtotals.groupBy("id").cogroup(totals.groupBy("asked_by"))
            count_table = cogrouped.applyInArrow(_replace_totals, _COUNT_TABLE_SCHEMA)
        joined = groups.cogroup(count_table.groupBy("id"))
        totals = joined.applyInArrow(
            _look_up_counts, "asked_by long, part long, counts binary"
        )
        return materialize(totals, "ngram-counts")

    def per_block(
        self,
        lookups: list[DataFrame],
        summarize: Callable[[Block, list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``summarize`` with each block and, per lookup, the corpus counts of its hashes."""
        n_lookups = len(lookups)
        indexed_lookups = (
            df.withColumn("lookup", F.lit(i)) for i, df in enumerate(lookups)
        )

        def summarize_block(block: pa.Table, found: pa.Table) -> pa.Table:
            counts = [[np.zeros(0, dtype=np.int64)] for _ in range(n_lookups)]
            if len(found):
                found = found.sort_by("part")
                for lookup_index, packed in zip(
                    found["lookup"].to_pylist(), found["counts"]
                ):
                    counts[lookup_index].append(unpack(packed).view(np.int64))
            return summarize(
                Block.read(block), [np.concatenate(parts) for parts in counts]
            )

        counts_by_block = reduce(DataFrame.unionByName, indexed_lookups).groupBy(
            "asked_by"
        )
        return (
            self._blocks.groupBy("block")
            .cogroup(counts_by_block)
            .applyInArrow(summarize_block, schema)
        )


def _to_blocks(
    batches: Iterator[pa.RecordBatch], fold_case: bool
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, batch in enumerate(
        split_batches(batches, BLOCK_BYTES), first_block_id
    ):
        words, lengths = split_words(
            pc.ascii_lower(batch["text"]) if fold_case else batch["text"]
        )
        words = words.dictionary_encode()
        yield pa.record_batch(
            {
                "block": pa.array([block_id], pa.int64()),
                "n_words": pa.array([len(words)], pa.int64()),
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "lengths": [pack(lengths)],
                "hashes": [pack(hashes_of(words.dictionary))],
                "words": [pack(words.indices.to_numpy())],
            }
        )


def _partition_counts(
    block: int, keys: np.ndarray, counts: np.ndarray, n: int
) -> pa.RecordBatch:
    partition_ids = ((keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).view(
        np.int64
    )
    starts = np.flatnonzero(run_start_mask(partition_ids))
    slices = list(map(slice, starts, [*starts[1:], len(keys)]))
    return pa.record_batch(
        {
            "part": partition_ids[starts],
            "block": np.full(len(starts), block, dtype=np.int64),
            "keys": pa.array(
                [_pack_sorted(keys[part]) for part in slices], pa.binary()
            ),
            "counts": pa.array([pack(counts[part]) for part in slices], pa.binary()),
        }
    )


def _repartition_counts(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        keys = _unpack_sorted(row["known"])
        counts = unpack(row["totals"])
        yield _partition_counts(row["id"].as_py(), keys, counts, n)


def _replace_totals(subtotals: pa.Table, found: pa.Table) -> pa.Table:
    totals = np.concatenate(
        [unpack(packed) for packed in found.sort_by("part")["counts"]]
    )
    return subtotals.drop_columns("totals").append_column("totals", [[pack(totals)]])


def _sum_counts(grams: pa.Table, least: int) -> pa.Table:
    keys = np.concatenate([_unpack_sorted(packed) for packed in grams["keys"]])
    counts = np.concatenate([unpack(packed) for packed in grams["counts"]])
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(run_start_mask(keys))
    totals = np.add.reduceat(counts[order], starts)
    meets_min_count = totals >= least
    return pa.table(
        {
            "id": grams["group"][:1],
            "known": [_pack_sorted(keys[starts[meets_min_count]])],
            "totals": [pack(totals[meets_min_count])],
        }
    )


def _look_up_counts(grams: pa.Table, table: pa.Table) -> pa.Table:
    # Append a sentinel entry for hashes that sort past the end of the table.
    table_keys = np.append(_unpack_sorted(table["known"][0]), np.uint64(0))
    totals = np.append(unpack(table["totals"][0]), np.uint64(1))
    packed_counts = []
    for packed in grams["keys"]:
        keys = _unpack_sorted(packed)
        indices = np.searchsorted(table_keys[:-1], keys)
        packed_counts.append(
            pack(np.where(table_keys[indices] == keys, totals[indices], np.uint64(1)))
        )
    return pa.table(
        {"asked_by": grams["block"], "part": grams["part"], "counts": packed_counts}
    )
