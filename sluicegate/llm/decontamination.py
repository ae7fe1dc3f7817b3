"""Find benchmark passages in documents within a maximum edit distance, using the q-gram lemma.

If a passage of ``m`` characters occurs with at most ``k`` edits, at least ``m + 1 - q * (k + 1)``
of its q-grams occur unchanged, on at most ``k + 1`` adjacent diagonals. Bands of diagonals with
that many hits are verified by banded alignment. The filter has no false negatives.

A passage starts at every character of an item. Adjacent passages share most of their q-grams, so
hits are counted per block of passages, and each passage in the block is then verified.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import KW_ONLY, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicegate.llm.batches import (
    NormalizedText,
    iter_ngram_hashes,
    concat_ranges,
    run_start_mask,
    split_batches,
    to_python_strings,
)
from sluicegate.llm.frames import skew_aware_join, select_id_and_text, exclude_doc_ids
from sluicegate.session import Workspace, materialize

INDEX_CHARS = 1 << 20

_SCAN_CHARS = 1 << 17
_SLOT_BITS = 22
_HITS_AT_ONCE = 1 << 22
_PASSAGES_PER_BLOCK = 32
_BAND_BATCH_SIZE = 1 << 10
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "KHMER", "LAO", "MYANMAR", "THAI")
_LEAK_SCHEMA = (
    "doc_id long, item_id long, start long, end long, edits long, n_chars long"
)
_LEAK_AGGREGATIONS = {"start": "min", "end": "max", "edits": "min", "n_chars": "max"}


@dataclass(frozen=True)
class MatchConfig:
    """Matching criteria for benchmark leaks. Case, punctuation and whitespace are always ignored.

    A passage is any ``passage_chars`` consecutive characters of an item; a shorter item is a single
    passage. Up to ``edit_rate`` edits per character are allowed, capped so one q-gram stays intact.

    An item shorter than ``exact_below`` characters (there is no minimum) must match exactly, and on
    word boundaries in space-delimited scripts. An item shorter than ``q`` is indexed as one n-gram.
    """

    passage_chars: int = 64
    _: KW_ONLY
    exact_below: int = 24
    edit_rate: float = 0.1
    q: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.q <= self.exact_below <= self.passage_chars:
            raise ValueError("Expected 1 <= q <= exact_below <= passage_chars")
        if not 0 <= self.edit_rate <= 0.25:
            raise ValueError("edit_rate must be from 0 to 0.25")

    def budget(self, length: int) -> int:
        if length < self.exact_below:
            return 0
        return min(int(self.edit_rate * length), length // self.q - 1)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find occurrences of the ``benchmark`` items (``item_id``, ``text``) in the documents.

    Returns one row per document row and matched item: ``doc_id``, ``item_id``, ``start`` and
    ``end`` (code point offsets spanning all matched passages, accurate to within the edit budget),
    ``edits`` (for the best passage) and ``n_chars`` (the passage length, which helps identify
    coincidental matches). Texts that are null or have no letter or digit, on either side, never
    match. Ids may be null or duplicated, other columns are ignored, and empty input gives an empty
    result. A very long text is loaded in full by a single task and scanned in chunks.

    Documents are never shuffled. The benchmark is broadcast in shards of about ``INDEX_CHARS``
    characters, and the documents are scanned once per shard.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter(
        F.length("text") > 0
    )
    n_shards = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // INDEX_CHARS + 1
    leak_dfs = []
    for shard in range(n_shards):
        shard_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard
        ).distinct()
        items_bc = spark.sparkContext.broadcast(
            [tuple(row) for row in shard_df.collect()]
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch], items_bc=items_bc
        ) -> Iterator[pa.RecordBatch]:
            index = _PassageIndex(items_bc.value, config)
            yield from map(index.search, split_batches(batches, 4 * _SCAN_CHARS))

        leak_dfs.append(
            materialize(
                select_id_and_text(docs).mapInArrow(search_partition, _LEAK_SCHEMA),
                "leaks",
            )
        )
        items_bc.unpersist()
    return reduce(DataFrame.unionByName, leak_dfs)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``min_edits`` and ``max_chars`` per row.

    The last two are null for uncontaminated rows. Rows with the same id, including null, are
    evaluated as a group. See ``find_leaks`` for matching details.
    """
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("key")
    with Workspace(docs.sparkSession) as workspace:
        leaks = find_leaks(docs, benchmark, config).groupBy(key)
        leaks = leaks.agg(
            F.count_distinct(F.struct("item_id")).alias("n"),
            F.min("edits").alias("min_edits"),
            F.max("n_chars").alias("max_chars"),
        )
        report = skew_aware_join(docs.select(key), leaks, "key", "left").select(
            "key.doc_id",
            F.col("n").isNotNull().alias("contaminated"),
            F.coalesce("n", F.lit(0)).alias("n_items"),
            "min_edits",
            "max_chars",
        )
        return workspace.keep(report, "contamination")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop all rows whose ``doc_id`` has a benchmark leak, preserving all columns."""
    with Workspace(docs.sparkSession) as workspace:
        leaks = find_leaks(docs, benchmark, config)
        contaminated_ids = workspace.keep(
            leaks.select("doc_id").distinct(), "leaking-ids"
        )
    return exclude_doc_ids(docs, contaminated_ids)


def _aggregate_leaks_by_item(leaks: pa.Table) -> pa.Table:
    aggregated = leaks.group_by(["row", "item"], use_threads=False).aggregate(
        list(_LEAK_AGGREGATIONS.items())
    )
    return aggregated.rename_columns(
        {f"{name}_{agg}": name for name, agg in _LEAK_AGGREGATIONS.items()}
    )


def _is_space_delimited_script(code: int) -> bool:
    """Return whether a code point belongs to a script that separates words with spaces."""
    return not unicodedata.name(chr(code), "").startswith(_UNSPACED_SCRIPTS)


class _PassageIndex:
    """Inverted index from q-gram hash to passage block and offset, built over benchmark items."""

    def __init__(self, items: list[tuple[int | None, str]], config: MatchConfig):
        self._item_ids = pa.array([item_id for item_id, _ in items], pa.int64())
        normalized = NormalizedText((text for _, text in items), gap=1)
        block_rows = []
        for item_idx, (end, padded_size) in enumerate(
            zip(np.cumsum(normalized.lengths()), normalized.lengths())
        ):
            # Items are padded with a space on each side, then the gap. Short ones must match the spaces too.
            start = end - padded_size + 1
            size = padded_size - 3
            length = min(size, config.passage_chars)
            is_short = 0 < size < config.exact_below
            margin = int(
                is_short
                and all(
                    map(_is_space_delimited_script, normalized.codes[start : end - 2])
                )
            )
            n_passages = size - length + 1 if size > 0 else 0
            for offset in range(0, n_passages, _PASSAGES_PER_BLOCK):
                span = (start + offset - margin, length + 2 * margin, margin)
                count = min(_PASSAGES_PER_BLOCK, n_passages - offset)
                block_rows.append((item_idx, *span, count, config.budget(length)))
        self._codes = normalized.codes
        (
            self._items,
            self._starts,
            self._lengths,
            self._margins,
            self._counts,
            self._budgets,
        ) = (
            np.array(block_rows, dtype=np.int64).reshape(-1, 6).T.copy()
        )
        gram_sizes = np.minimum(self._lengths, config.q)
        self._qs = np.unique(gram_sizes).tolist() or [config.q]
        self._needed = self._lengths + 1 - gram_sizes * (self._budgets + 1)
        self._slack = config.budget(config.passage_chars)
        self._reach = config.passage_chars + _PASSAGES_PER_BLOCK + self._slack

        n_grams = self._lengths + self._counts - gram_sizes
        blocks = np.repeat(np.arange(len(n_grams)), n_grams)
        positions = concat_ranges(self._starts, n_grams)
        slots = np.zeros(len(positions), dtype=np.uint32)
        for q, slot_by_position in zip(self._qs, self._slots(self._codes)):
            slots[gram_sizes[blocks] == q] = slot_by_position[
                positions[gram_sizes[blocks] == q]
            ]
        # Entries are packed so that adding a text position gives the hit's block and diagonal.
        entries = (
            (blocks << 32)
            + self._reach
            - concat_ranges(np.zeros_like(n_grams), n_grams)
        )
        self._entries = entries[np.argsort(slots)]
        self._sizes = np.bincount(slots, minlength=1 << _SLOT_BITS).astype(np.int32)
        self._firsts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        self._filled = self._sizes > 0

    def _slots(self, codes: np.ndarray) -> list[np.ndarray]:
        """Return the hash slot of the q-gram at each position, for each q-gram size in use."""
        hashes_by_q = enumerate(iter_ngram_hashes(codes, self._qs[-1]), 1)
        return [
            hashes >> np.uint32(32 - _SLOT_BITS)
            for q, hashes in hashes_by_q
            if q in self._qs
        ]

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        # The gap exceeds the edit budget, so no alignment can span two documents.
        text = NormalizedText(to_python_strings(batch["text"]), gap=self._slack + 1)
        leak_tables = [self._located(text, np.zeros((4, 0), dtype=np.int64))]
        for chunk_start in range(0, len(text.codes), _SCAN_CHARS):
            chunk = text.codes[chunk_start : chunk_start + _SCAN_CHARS + self._reach]
            for blocks, diagonals in self._bands(chunk, chunk_start):
                for band_idx in range(0, len(blocks), _BAND_BATCH_SIZE):
                    band_slice = slice(band_idx, band_idx + _BAND_BATCH_SIZE)
                    matches = self._align(
                        text.codes, blocks[band_slice], diagonals[band_slice]
                    )
                    leak_tables.append(self._located(text, matches))
        leaks = _aggregate_leaks_by_item(pa.concat_tables(leak_tables))
        columns = {name: leaks[name].combine_chunks() for name in _LEAK_AGGREGATIONS}
        doc_ids = batch["doc_id"].take(leaks["row"].combine_chunks())
        item_ids = self._item_ids.take(leaks["item"].combine_chunks())
        return pa.record_batch({"doc_id": doc_ids, "item_id": item_ids} | columns)

    def _located(self, text: NormalizedText, matches: np.ndarray) -> pa.Table:
        """Map ``_align`` matches to source offsets and aggregate to one row per text and item."""
        blocks, starts, ends, edits = matches
        row_indices = text.owners((starts + ends) // 2)
        margins = self._margins[blocks]
        leaks = {
            "row": row_indices,
            "item": self._items[blocks],
            "start": text.offsets(starts + margins, row_indices),
            "end": text.offsets(ends - margins, row_indices),
            "edits": edits,
            "n_chars": self._lengths[blocks] - 2 * margins,
        }
        return _aggregate_leaks_by_item(pa.table(leaks))

    def _bands(
        self, codes: np.ndarray, offset: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the block and lowest diagonal of each candidate band with enough q-gram hits.

        A band starts at every diagonal with a hit, so bands overlap and no alignment is split across
        them. ``offset`` is the position of ``codes`` in the full text. Repetitive text, where every
        position hits many blocks, is split into overlapping halves until its hits fit in memory.
        """
        slots_by_q = self._slots(codes)
        positions_by_q = [
            np.flatnonzero(self._filled.take(slots)) for slots in slots_by_q
        ]
        positions = np.concatenate(positions_by_q)
        slots = np.concatenate([*map(np.take, slots_by_q, positions_by_q)])
        sizes = self._sizes[slots]
        if sizes.sum() > _HITS_AT_ONCE and len(codes) > 2 * self._reach:
            mid = (len(codes) - self._reach) // 2
            yield from self._bands(codes[: mid + self._reach], offset)
            yield from self._bands(codes[mid:], offset + mid)
            return
        hits = self._entries[concat_ranges(self._firsts[slots], sizes)] + np.repeat(
            positions, sizes
        )
        hits.sort()
        first_idx = np.flatnonzero(run_start_mask(hits))
        blocks = hits[first_idx] >> 32
        last_idx = first_idx + self._needed[blocks] - 1
        widths = hits[np.minimum(last_idx, len(hits) - 1)] - hits[first_idx]
        is_candidate = (last_idx < len(hits)) & (widths <= self._budgets[blocks])
        yield blocks[is_candidate], (
            hits[first_idx[is_candidate]] & 0xFFFFFFFF
        ) - self._reach + offset

    def _align(
        self, codes: np.ndarray, blocks: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Run banded alignment and return block, start, end and edits for passages within budget.

        Costs never decrease from one row to the next, so a passage is pruned once it is over budget.
        """

        def get_codes(positions: np.ndarray) -> np.ndarray:
            return codes.take(positions, mode="clip") * (positions >= 0)

        counts = self._counts[blocks]
        width = 2 * self._slack + 1
        starts = concat_ranges(self._starts[blocks], counts)
        band_starts, blocks = concat_ranges(diagonals - self._slack, counts), np.repeat(
            blocks, counts
        )
        window = get_codes(band_starts + np.arange(-1, width - 1)[:, None])
        costs = np.zeros(window.shape, dtype=np.min_scalar_type(self._reach + width))
        last_rows = set((self._lengths[blocks[run_start_mask(blocks)]] - 1).tolist())
        matches = [np.zeros((4, 0), dtype=np.int64)]
        for row in range(max(last_rows) + 1):
            window = np.vstack([window[1:], get_codes(band_starts + (row + width - 1))])
            prev_costs, costs = costs, costs + (window != self._codes[starts + row])
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            for step in (1 << bit for bit in range(self._slack.bit_length())):
                np.minimum(costs[step:], costs[:-step] + step, out=costs[step:])
            if row in last_rows or row % 8 == 7:
                edits = costs.min(axis=0)
                in_budget = edits <= self._budgets[blocks]
                is_complete = self._lengths[blocks] == row + 1
                matched, active = np.flatnonzero(
                    in_budget & is_complete
                ), np.flatnonzero(in_budget & ~is_complete)
                match_starts = band_starts[matched] + costs[:, matched].argmin(axis=0)
                matches.append(
                    np.stack(
                        [
                            blocks[matched],
                            match_starts,
                            match_starts + row + 1,
                            edits[matched],
                        ]
                    )
                )
                if not len(active):
                    break
                blocks, starts, band_starts, window, costs = (
                    values.take(active, axis=-1)
                    for values in (blocks, starts, band_starts, window, costs)
                )
        return np.concatenate(matches, axis=1)
