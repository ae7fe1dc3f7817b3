"""Mix possibly overlapping sources to target weights.

Documents with the same set of sources form a membership pattern. A min-cost flow over the pattern
sizes decides how many words each pattern contributes to each source. A pattern's documents are then
ordered by a seeded hash, repeated once per epoch, and split into segments sized by the flow. Each
cutoff is a single hash value, so selection never sorts or shuffles the text.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate, cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicegate.llm.flow import Pattern, allocate_capped_shares, route
from sluicegate.llm.frames import temp_column_name, word_count
from sluicegate.session import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

MAX_PATTERNS = 100_000

_NO_DRAW = -1


def make_cyclic_weights(*weights: float) -> Weights:
    """Assign ``weights`` round-robin to the sources, sorted by code point with null last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``members`` has ``doc_id``, ``sources``, ``size`` and ``taken_for``.

    ``taken_for`` lists the source that a document counts toward each time it is sampled.
    """

    source_sizes: dict[Source, int]
    targets: dict[Source, float]
    members: DataFrame
    _selection: Callable[[DataFrame], DataFrame]

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the selected rows unchanged, each repeated as many times as it is sampled."""
        return self._selection(docs)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    sources: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the word count of ``docs``, split among the sources by weight.

    ``sources`` is an array of each document's sources, by default just its ``source``. ``weights``
    is a mapping, where missing sources have weight 0, or a function from the sorted sources to such
    a mapping. No document is sampled more than ``max_epochs`` times, so each target is capped at
    that multiple of its source's size and the excess is redistributed to the other sources. Heavily
    overlapping sources may still fall short. Otherwise each segment is within one document of its
    quota. The result is deterministic.

    Null is treated as a regular source; a document with a null or empty array is never sampled.
    Null or empty text has size 0. Duplicate rows are sampled together, ids may be null, other
    columns are ignored, and empty input gives an empty mix. The flow is solved on the driver, with
    one row per pattern; more than ``MAX_PATTERNS`` patterns raise a ``ValueError``.
    """
    sources = F.array("source") if sources is None else sources
    distinct_sources = F.array_distinct(
        F.coalesce(sources.cast("array<string>"), F.array())
    )
    pattern = F.to_json(F.array_sort(distinct_sources))
    sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    doc_sizes = docs.select(
        "doc_id",
        pattern.alias("pattern"),
        word_count(F.col("text")).alias("size"),
        sample_hash.alias("draw"),
    )
    doc_sizes = materialize(doc_sizes, "mix-sizes")

    totals = (
        doc_sizes.groupBy("pattern")
        .agg(F.sum("size"), F.count("*"))
        .limit(MAX_PATTERNS + 1)
    )
    totals = sorted(totals.collect())
    if len(totals) > MAX_PATTERNS:
        raise ValueError(
            f"More than {MAX_PATTERNS} combinations of sources; use coarser sources"
        )
    patterns = {key: tuple(json.loads(key)) for key, _, _ in totals}
    pattern_sizes = {patterns[key]: size for key, size, _ in totals}
    source_sizes, targets = _compute_source_targets(
        pattern_sizes, weights, budget, max_epochs
    )
    flows = route(
        pattern_sizes, {s: round(target) for s, target in targets.items()}, max_epochs
    )

    segments = [
        {"pattern": key, "source": source, "epoch": end // size, "words": end % size}
        for key, size, _ in totals
        for source, end in zip(
            flows[patterns[key]], accumulate(flows[patterns[key]].values())
        )
    ]
    cutoffs = _compute_cutoffs(
        doc_sizes, segments, max((n for _, _, n in totals), default=1)
    )

    def with_sampled_sources(
        df: DataFrame, pattern: Column, sample_hash: Column, output_col: str
    ) -> DataFrame:
        key_col = temp_column_name("pattern")
        hash_col = temp_column_name("draw")
        # Safe to broadcast: there is one row per pattern, and the pattern count is checked above.
        df = df.withColumn(hash_col, sample_hash).join(
            F.broadcast(cutoffs.toDF(key_col, output_col)),
            pattern == F.col(key_col),
            "left",
        )
        return df.withColumn(
            output_col,
            _assign_epoch_sources(F.col(output_col), F.col(hash_col), max_epochs),
        ).drop(key_col, hash_col)

    def sample_rows(df: DataFrame) -> DataFrame:
        sources_col = temp_column_name("takings")
        sampled = with_sampled_sources(df, pattern, sample_hash, sources_col)
        return sampled.withColumn(sources_col, F.explode(sources_col)).drop(sources_col)

    members = with_sampled_sources(
        doc_sizes, F.col("pattern"), F.col("draw"), "taken_for"
    ).select(
        "doc_id",
        F.from_json("pattern", "array<string>").alias("sources"),
        "size",
        "taken_for",
    )
    return MixPlan(source_sizes, targets, members, sample_rows)


def _compute_source_targets(
    pattern_sizes: dict[Pattern, int], weights: Weights, budget: float, max_epochs: int
) -> tuple[dict[Source, int], dict[Source, float]]:
    source_sizes: Counter = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    source_weights = weights(sorted_sources) if callable(weights) else weights
    targets = allocate_capped_shares(
        {source: source_weights.get(source, 0) for source in sorted_sources},
        {source: max_epochs * source_sizes[source] for source in sorted_sources},
        budget * sum(pattern_sizes.values()),
    )
    return {source: source_sizes[source] for source in sorted_sources}, targets


def _compute_cutoffs(
    doc_sizes: DataFrame, segments: list[dict], max_pattern_rows: int
) -> DataFrame:
    """Return each pattern's segment cutoffs in order, as (epoch, last hash value, source).

    A segment ends ``words`` words into an epoch. A histogram locates the hash bucket containing
    that offset, and only that bucket is sorted. The histogram and the bucket each have about the
    square root of the pattern's row count.
    """
    schema = pa.schema(
        {
            "pattern": pa.string(),
            "source": pa.string(),
            "epoch": pa.int64(),
            "words": pa.int64(),
        }
    )
    segment_ends = doc_sizes.sparkSession.createDataFrame(
        pa.Table.from_pylist(segments, schema)
    )
    bucket_bits = max(1, math.ceil(math.log2(max_pattern_rows) / 2))
    bucketed = doc_sizes.withColumn("bucket", F.shiftright("draw", 63 - bucket_bits))

    def with_word_offsets(
        df: DataFrame, partition_cols: list[str], order_col: str
    ) -> DataFrame:
        summed = df.groupBy(*partition_cols, order_col).agg(F.sum("size").alias("size"))
        running_total = F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        )
        return summed.withColumn("before", running_total - F.col("size"))

    buckets = with_word_offsets(bucketed, ["pattern"], "bucket").join(
        segment_ends, "pattern"
    )
    remaining = F.col("words") - F.col("before")
    cutoff_buckets = buckets.filter((remaining >= 0) & (remaining < F.col("size")))
    cutoff_buckets = cutoff_buckets.select(
        "pattern", "bucket", "source", "epoch", "words", remaining.alias("left")
    )
    cutoff_buckets = materialize(cutoff_buckets, "mix-buckets")

    join_keys = ["pattern", "bucket"]
    hash_offsets = with_word_offsets(
        bucketed.join(cutoff_buckets, join_keys, "left_semi"), join_keys, "draw"
    )
    # A document that straddles a cutoff goes to the side containing most of its words.
    in_segment = F.col("before") + F.col("size") / 2 <= F.col("left")
    prev_bucket_end = F.shiftleft("bucket", 63 - bucket_bits) - 1
    last_hash = F.when(in_segment, F.col("draw")).otherwise(prev_bucket_end)
    last_hash = F.when(F.col("words") == 0, _NO_DRAW).otherwise(last_hash)
    cutoffs = hash_offsets.join(cutoff_buckets, join_keys).groupBy(
        "pattern", "source", "epoch", "words"
    )
    cutoffs = cutoffs.agg(F.max(last_hash).alias("last")).groupBy("pattern")
    sorted_cutoffs = F.array_sort(
        F.collect_list(F.struct("epoch", "last", "words", "source"))
    )
    return materialize(cutoffs.agg(sorted_cutoffs.alias("cuts")), "mix-cuts")


def _assign_epoch_sources(
    cutoffs: Column, sample_hash: Column, max_epochs: int
) -> Column:
    """For each epoch in which the document is sampled, return the source of the segment containing it."""

    def find_segment(epoch: Column) -> Column:
        def is_at_or_after_doc(cutoff: Column) -> Column:
            return (cutoff["epoch"] > epoch) | (
                (cutoff["epoch"] == epoch) & (cutoff["last"] >= sample_hash)
            )

        return F.get(F.filter(cutoffs, is_at_or_after_doc), 0)

    segments = F.array_compact(
        F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), find_segment)
    )
    return F.transform(segments, lambda segment: segment["source"])
