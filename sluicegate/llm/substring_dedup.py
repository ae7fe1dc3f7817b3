"""Remove passages duplicated from earlier documents, using sharded suffix automata.

Reference text (text that later documents may duplicate) is sharded, and a suffix automaton is built
per shard. Documents are streamed through the automata to compute matching statistics, and every
maximal match of at least ``min_words`` words is removed.

Matching every document against every shard would be quadratic in corpus size, so text is routed by
minimizer. Each window of ``min_words`` words has a *seed*, the minimum hash of its shorter n-grams,
so identical windows have identical seeds. The lowest ``doc_id`` containing a seed is its *home*,
the partition key that sends all windows with that seed to the same shard. Windows whose seed occurs
in only one document are skipped. A *hot* seed, one found in many documents, would skew its shard
and is extended to the hash of the full window. Seeds only select candidates: the automata determine
what matches, the match length and which document came first.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicegate.llm.batches import concat_ranges, iter_rows, run_start_mask
from sluicegate.llm.frames import (
    skew_aware_join,
    materialize_precompressed,
    temp_column_name,
    word_count,
)
from sluicegate.llm.ngram_counts import Block, Corpus, Occurrences, pack, unpack
from sluicegate.llm.suffix_automaton import SuffixAutomaton
from sluicegate.session import Workspace, materialize

MIN_WORDS = 13
# Target word counts per reference shard and per tile (a group of passages matched in one task).
SHARD_WORDS = 1 << 17
TILE_WORDS = 1 << 20
# Total size limit for broadcast automata. The remaining shards are shuffled with their passages.
BROADCAST_BYTES = 32 << 20
# Seeds found in more documents than this are hot, and are extended to the full window.
MAX_SEED_HOLDERS = 32

_MAX_BROADCAST_SHARDS = 4096
_PASSAGE_BATCH_SIZE = 4096
_WORD_BYTES = 8
_ROW_KEY_TYPE = "struct<id:bigint,digest:bigint>"
_SEGMENT_SCHEMA = f"doc_ids array<{_ROW_KEY_TYPE}>, lengths binary, hashes binary, words binary, starts binary, hot binary"
_SEED_RANGE_SCHEMA = "held_in long, seed long, low long, high long"
_PASSAGE_SCHEMA = (
    f"row {_ROW_KEY_TYPE}, start long, home long, is_reference boolean, words binary"
)
_SPAN_SCHEMA = "id long, digest long, start long, end long"
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove runs of ``min_words`` or more words that also occur in a row with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. Matches
    are computed against the original input, so the first document containing a passage keeps it.
    Repetition within a single document is not removed.

    Returns all input rows and columns, with ``text`` deduplicated and these columns added or
    replaced: ``n_words`` (before removal), ``n_removed`` and ``removed`` (the maximal removed spans,
    as ``start`` and exclusive ``end`` word offsets). Retained words keep their trailing whitespace.

    Null text stays null and has zero words. Rows with the same id are not deduplicated against each
    other, and each is matched on its own text. Rows with a null id are neither modified nor used as
    reference text. Empty input gives an empty result. Each text is loaded in full by a single task,
    so time and memory grow linearly with its length.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    text = F.col("text").cast("string")
    doc_id = F.col("doc_id").cast("long")
    row_key = F.struct(doc_id.alias("id"), F.xxhash64(text).alias("digest"))
    with Workspace(docs.sparkSession) as workspace:
        passages = _route_passages(docs.filter(doc_id.isNotNull()), row_key, min_words)
        spans = workspace.keep(
            _merge_overlapping_spans(_find_maximal_matches(passages, min_words)),
            "repeated-spans",
        )

    key_col = temp_column_name("row")
    spans_col = temp_column_name("spans")
    joined = docs.join(
        spans.toDF(key_col, spans_col), row_key == F.col(key_col), "left"
    )
    has_spans = F.col(spans_col).isNotNull()
    removed = F.coalesce(spans_col, F.array())
    deduped_text = F.arrow_udf(_remove_spans, "string")(
        F.when(has_spans, text), F.col(spans_col)
    )
    n_removed = F.aggregate(
        removed,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    stats_columns = {
        "n_words": word_count(text),
        "n_removed": n_removed,
        "removed": removed,
    }
    return joined.withColumns(
        {"text": F.coalesce(deduped_text, text)} | stats_columns
    ).drop(key_col, spans_col)


def _route_passages(docs: DataFrame, row_key: Column, min_words: int) -> DataFrame:
    """Return passages (runs of windows with the same home) with their words and ``start`` offset."""
    with Workspace(docs.sparkSession) as workspace:
        corpus = Corpus(docs, row_key, fold_case=False)
        seed_counts = corpus.join_counts(
            partial(_count_docs_per_seed, min_words=min_words)
        )
        extract_segments = partial(_extract_shared_segments, min_words=min_words)
        blocks = corpus.per_block([seed_counts], extract_segments, _SEGMENT_SCHEMA)
        blocks = blocks.withColumn("block", F.monotonically_increasing_id())
        blocks = materialize_precompressed(blocks, "shared-stretches")

        seed_ranges = blocks.mapInArrow(
            partial(_collect_seed_id_ranges, min_words=min_words), _SEED_RANGE_SCHEMA
        )
        seed_ranges = materialize(seed_ranges, "held-seeds")
        homes = seed_ranges.groupBy("seed").agg(
            F.min("low").alias("home"), F.max("high").alias("last")
        )
        seed_lookup = skew_aware_join(
            seed_ranges.select("held_in", "seed"), homes.filter("home < last"), "seed"
        )
        cogrouped = blocks.groupBy("block").cogroup(seed_lookup.groupBy("held_in"))
        passages = cogrouped.applyInArrow(
            lambda b, seeds: _split_into_passages(b, seeds, min_words), _PASSAGE_SCHEMA
        )
        return workspace.keep(passages, "passages")


def _compute_seeds(block: Block, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's end position in the block and its seed."""
    seed_words = max(1, 2 * min_words // 3)
    ngram_hashes = block.ngrams(seed_words)
    min_hashes = reduce(
        np.minimum,
        (np.roll(ngram_hashes, shift) for shift in range(min_words - seed_words + 1)),
    )
    ends = np.flatnonzero(block.places() >= min_words - 1)
    # Rehash the minima: they are small values that would all land in the first hash partitions.
    return ends, min_hashes[ends] * np.uint64(0x9E3779B97F4A7C15)


def _find_seed_runs(
    block: Block, min_words: int
) -> tuple[np.ndarray, np.ndarray, Occurrences]:
    """Group consecutive windows with the same seed and document into runs.

    Returns the window end positions, each window's run index, and the runs grouped by seed.
    """
    ends, seeds = _compute_seeds(block, min_words)
    doc_indices = block.owners()[ends]
    is_run_start = run_start_mask(seeds) | run_start_mask(doc_indices)
    return (
        ends,
        np.cumsum(is_run_start) - 1,
        Occurrences.of(seeds[is_run_start], doc_indices[is_run_start]),
    )


def _count_docs_per_seed(block: Block, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    *_, runs = _find_seed_runs(block, min_words)
    return runs.keys[runs.new_key], np.bincount(
        np.cumsum(runs.new_key)[runs.new_owner] - 1
    )


def _extract_shared_segments(
    block: Block, counts: list[np.ndarray], min_words: int
) -> pa.Table:
    """Filter a block to segments: runs of windows whose seeds also occur in other rows."""
    ends, run_indices, runs = _find_seed_runs(block, min_words)
    doc_counts = np.empty(len(runs.keys), dtype=np.int64)
    doc_counts[runs.order] = counts[0][np.cumsum(runs.new_key) - 1]
    doc_counts = doc_counts[run_indices]
    ends = ends[doc_counts > 1]
    doc_counts = doc_counts[doc_counts > 1]
    offsets, lengths = _windows_to_word_ranges(
        ends, _window_gap_mask(block, ends), min_words
    )
    words = pa.array(block.words[concat_ranges(offsets, lengths)]).dictionary_encode()
    row_keys = block.doc_ids.take(block.owners()[offsets])
    arrays = {
        "lengths": lengths,
        "hashes": words.dictionary.to_numpy(),
        "words": words.indices.to_numpy(),
        "starts": block.places()[offsets],
        "hot": doc_counts > MAX_SEED_HOLDERS,
    }
    columns = {name: [pack(values)] for name, values in arrays.items()}
    return pa.table(
        {"doc_ids": pa.ListArray.from_arrays([0, len(row_keys)], row_keys)} | columns
    )


def _window_gap_mask(block: Block, ends: np.ndarray) -> np.ndarray:
    """Return a mask of windows that do not directly follow the previous one in the same document."""
    return run_start_mask(ends - np.arange(len(ends))) | run_start_mask(
        block.owners()[ends]
    )


def _windows_to_word_ranges(
    ends: np.ndarray, is_run_start: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and word count of each run of adjacent windows."""
    run_starts = np.flatnonzero(is_run_start)
    return ends[run_starts] - (min_words - 1), np.diff(run_starts, append=len(ends)) + (
        min_words - 1
    )


def _compute_extended_seeds(
    segments: pa.RecordBatch | pa.Table, min_words: int
) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray]:
    """Decode one row of segments and compute its seeds, extending hot seeds to the full window.

    Returns the block and each window's end position, seed and ``doc_id``.
    """
    block = Block.read(segments)
    ends, seeds = _compute_seeds(block, min_words)
    seeds = np.where(unpack(segments["hot"][0]), block.ngrams(min_words)[ends], seeds)
    doc_ids = block.doc_ids.field("id").to_numpy()[block.owners()[ends]]
    return block, ends, seeds.view(np.int64), doc_ids


def _collect_seed_id_ranges(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct seeds with their minimum and maximum ``doc_id`` in that block."""
    for batch in batches:
        for row_index, block_id in enumerate(batch["block"].to_pylist()):
            _, _, seeds, doc_ids = _compute_extended_seeds(
                batch[row_index : row_index + 1], min_words
            )
            is_run_start = run_start_mask(seeds) | run_start_mask(doc_ids)
            runs = Occurrences.of(seeds[is_run_start], doc_ids[is_run_start])
            group_starts = np.flatnonzero(runs.new_key)
            yield pa.record_batch(
                {
                    "held_in": np.full(len(group_starts), block_id),
                    "seed": runs.keys[group_starts],
                    "low": np.minimum.reduceat(runs.owners, group_starts),
                    "high": np.maximum.reduceat(runs.owners, group_starts),
                }
            )


def _split_into_passages(
    segments: pa.Table, seed_lookup: pa.Table, min_words: int
) -> pa.Table:
    """Split a block's segments into passages wherever ``home`` or ``is_reference`` changes."""
    block, ends, seeds, doc_ids = _compute_extended_seeds(segments, min_words)
    seed_lookup = seed_lookup.sort_by("seed")
    shared_seeds, homes, max_doc_ids = (
        seed_lookup[name].to_numpy() for name in ("seed", "home", "last")
    )
    shared_windows = np.flatnonzero(np.isin(seeds, shared_seeds))
    lookup_indices = np.searchsorted(shared_seeds, seeds[shared_windows])
    ends = ends[shared_windows]
    doc_ids = doc_ids[shared_windows]
    homes = homes[lookup_indices]
    # Windows with the same extended seed are identical, so only the home's copy is needed as a
    # reference. A seed's last document is never needed, since no later document can match it.
    may_differ = unpack(segments["hot"][0])[shared_windows] == 0
    is_reference = (doc_ids == homes) | (
        may_differ & (doc_ids < max_doc_ids[lookup_indices])
    )
    is_run_start = (
        _window_gap_mask(block, ends)
        | run_start_mask(homes)
        | run_start_mask(is_reference)
    )
    offsets, lengths = _windows_to_word_ranges(ends, is_run_start, min_words)
    segment_indices = block.owners()[offsets]
    starts = (
        unpack(segments["starts"][0]).view(np.int64)[segment_indices]
        + block.places()[offsets]
    )
    words = [
        block.words[offset : offset + length].tobytes()
        for offset, length in zip(offsets, lengths)
    ]
    return pa.table(
        {
            "row": block.doc_ids.take(segment_indices),
            "start": starts,
            "home": homes[is_run_start],
            "is_reference": is_reference[is_run_start],
            "words": pa.array(words, pa.binary()),
        }
    )


def _total_word_count() -> Column:
    return F.coalesce(F.sum(F.length("words").cast("long")), F.lit(0)) / _WORD_BYTES


def _get_passage_words(passage: dict) -> np.ndarray:
    return np.frombuffer(passage["words"].as_buffer(), dtype=np.int64)


def _find_maximal_matches(passages: DataFrame, min_words: int) -> DataFrame:
    """Find each passage's maximal matches against documents with lower ids in its home shard."""
    references = passages.filter("is_reference")
    n_shards = int(references.agg(_total_word_count()).first()[0]) // SHARD_WORDS + 1
    shard = F.pmod(F.xxhash64("home"), F.lit(n_shards)).alias("shard")
    distinct_references = references.groupBy(shard, "words").agg(
        F.min("row.id").alias("owner")
    )
    built_automata = distinct_references.groupBy("shard").applyInArrow(
        _build_automaton, "shard long, n_bytes long, automaton array<binary>"
    )
    automata = materialize_precompressed(built_automata, "automata")

    candidates = passages.filter(F.col("row.id") > F.col("home"))
    candidates = candidates.select(shard, "row.id", "row.digest", "start", "words")
    shard_stats = candidates.groupBy("shard").agg(_total_word_count().alias("n_words"))
    shard_stats = materialize(
        shard_stats.join(automata.drop("automaton"), "shard"), "shard-demand"
    )
    is_broadcast = F.col("shard").isin(_select_broadcast_shards(shard_stats))
    automata_by_shard = {
        row.shard: row.automaton for row in automata.filter(is_broadcast).collect()
    }
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(automata_by_shard)

    map_side_candidates = candidates.filter(is_broadcast).sortWithinPartitions("shard")
    tiles = _build_passage_tiles(
        *(df.filter(~is_broadcast) for df in (candidates, automata, shard_stats))
    )
    spans = map_side_candidates.unionByName(tiles, allowMissingColumns=True).mapInArrow(
        lambda batches: _stream(batches, broadcast_automata.value, min_words),
        _SPAN_SCHEMA,
    )
    spans = materialize(spans, "spans")
    broadcast_automata.destroy()
    return spans


def _build_automaton(shard: pa.Table) -> pa.Table:
    sequences = (
        (row["owner"].as_py(), _get_passage_words(row))
        for row in iter_rows(shard.to_batches())
    )
    packed = SuffixAutomaton.of(sequences).packed()
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "n_bytes": [sum(map(len, packed))],
            "automaton": [packed],
        }
    )


def _select_broadcast_shards(shard_stats: DataFrame) -> list[int]:
    """Greedily select the shards with the most words to match, within ``BROADCAST_BYTES``."""
    selected, remaining_bytes = [], BROADCAST_BYTES
    for shard in shard_stats.orderBy(F.desc("n_words"), "shard").take(
        _MAX_BROADCAST_SHARDS
    ):
        if shard.n_bytes <= remaining_bytes:
            selected.append(shard.shard)
            remaining_bytes -= shard.n_bytes
    return selected


def _build_passage_tiles(
    passages: DataFrame, automata: DataFrame, shard_stats: DataFrame
) -> DataFrame:
    """Salt passages into tiles of about ``TILE_WORDS`` words, each preceded by its automaton."""
    tile_counts = shard_stats.select(
        "shard", F.ceil(F.col("n_words") / TILE_WORDS).alias("n_tiles")
    )
    tile = F.pmod(F.xxhash64("id", "digest", "start"), "n_tiles")
    salted_passages = (
        skew_aware_join(passages, tile_counts, "shard")
        .withColumn("tile", tile)
        .drop("n_tiles")
    )
    replicated_automata = automata.join(tile_counts, "shard").selectExpr(
        "shard", "explode(sequence(0L, n_tiles - 1)) AS tile", "automaton"
    )
    tiles = salted_passages.unionByName(
        replicated_automata, allowMissingColumns=True
    ).repartition("shard", "tile")
    return tiles.sortWithinPartitions("shard", "tile", F.col("automaton").isNull())


def _stream(
    batches: Iterator[pa.RecordBatch],
    automata_by_shard: dict[int, list[bytes]],
    min_words: int,
) -> Iterator[pa.RecordBatch]:
    """Match passages against their shard's automaton, deserializing one automaton at a time."""
    for (shard, _), rows in groupby(
        iter_rows(batches), key=lambda row: (row["shard"], row["tile"])
    ):
        packed = automata_by_shard.get(shard.as_py()) or next(rows)["automaton"].as_py()
        automaton = SuffixAutomaton.unpacked(pa.array(packed, pa.binary()))
        while passages := list(islice(rows, _PASSAGE_BATCH_SIZE)):
            spans = [
                span
                for passage in passages
                for span in _find_matched_spans(automaton, passage, min_words)
            ]
            columns = np.array(spans, dtype=np.int64).reshape(-1, 4).T
            yield pa.record_batch(list(columns), ["id", "digest", "start", "end"])


def _find_matched_spans(
    automaton: SuffixAutomaton, passage: dict, min_words: int
) -> list[list[int]]:
    """Return the maximal spans of a passage covered by matches of at least ``min_words`` words."""
    doc_id, digest, start = (
        passage[name].as_py() for name in ("id", "digest", "start")
    )
    match_lengths = automaton.matching_statistics(
        _get_passage_words(passage), before=doc_id
    )
    spans = []
    for end, length in enumerate(match_lengths, start + 1):
        if length < min_words:
            continue
        if spans and end - length <= spans[-1][-1]:
            spans[-1][-1] = end
        else:
            spans.append([doc_id, digest, end - length, end])
    return spans


def _merge_overlapping_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into a sorted array of spans for each row key."""
    window_spec = Window.partitionBy("id", "digest").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.distinct()
        .withColumn("begins", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("begins").over(window_spec))
        .groupBy("id", "digest", "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "merged"
            )
        )
        .groupBy("id", "digest")
        .agg(F.sort_array(F.collect_list("merged")).alias("spans"))
        .select(F.struct("id", "digest").alias("row"), "spans")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given word spans from each text, preserving nulls."""
    results: list[bytes | None] = [None] * len(texts)
    for row_index in np.flatnonzero(
        texts.is_valid().to_numpy(zero_copy_only=False)
    ).tolist():
        text = np.frombuffer(texts[row_index].as_buffer(), dtype=np.uint8)
        is_space = _IS_SPACE.take(text)
        word_starts = np.append(
            np.flatnonzero(run_start_mask(is_space) & ~is_space), len(text)
        )
        starts, ends = (
            word_starts[field.to_numpy()] for field in spans[row_index].values.flatten()
        )
        results[row_index] = b"".join(
            text[lo:hi] for lo, hi in zip([0, *ends], [*starts, len(text)])
        )
    return pa.array(results, pa.binary()).view(pa.string())
