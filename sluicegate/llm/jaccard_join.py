"""An exact Jaccard self-join of documents on word shingles, using prefix trees.

1. Shingles are counted over the corpus and ordered globally, rarest first. Documents with too many
   unique shingles cannot match anything and are pruned. Identical sets are deduplicated.
2. Prefix filtering: similar sets share a token in their prefixes. Such sets form candidate groups.
3. Groups are split into tiles of bounded size, and each tile is joined using a prefix tree.

Sets are compared by 56-bit hashes of their shingles, and are identical if their 128-bit digests match.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicegate.llm.batches import iter_rows
from sluicegate.llm.components import connected_components
from sluicegate.llm.frames import skew_aware_join, temp_column_name, exclude_doc_ids
from sluicegate.llm.ngram_counts import Block, Corpus, Occurrences
from sluicegate.llm.prefix_tree import SortedSet, find_similar_sets
from sluicegate.session import Workspace, materialize

TILE_TOKENS = 200_000
TILE_SETS = 64

_HASH_BITS = 56
_SET_SCHEMA = "doc_id long, set_id binary, size long, reach long, tokens array<long>, anchors array<long>"


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Group documents linked, directly or transitively, by a Jaccard similarity of at least ``percent``.

    A document's set is its distinct shingles of ``width`` words, or its whole word sequence if it
    is shorter. Text is split on ASCII whitespace, and A to Z are lowercased.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the group) and ``class_id`` (the smallest id with an identical set). Null or blank text has an
    empty set and matches nothing. Rows are compared regardless of id: repeated rows are duplicates,
    and a null id never identifies a group. Other columns are ignored; empty input gives an empty
    result. A very long text, and later its set, must fit in the memory of a single task.

    A first pass joins each set with a bounded number of likely matches. The exhaustive pass then
    skips pairs that are already connected, which avoids pairwise comparison within a large cluster
    of near-duplicates without missing any link between groups.
    """
    with Workspace(docs.sparkSession) as workspace:
        members, sets = _build_shingle_sets(docs, width, percent)
        first_pass = connected_components(
            _join_tiles(_likely_tiles(sets), percent, spanning=True)
        )
        tiles = _build_exhaustive_tiles(
            sets, _relabel_components(_extract_prefixes(sets, percent), first_pass)
        )
        second_pass = connected_components(_join_tiles(tiles, percent, spanning=True))

        classes = _assign_class_ids(members).withColumn("component", F.col("set_id"))
        classes = materialize(
            _relabel_components(_relabel_components(classes, first_pass), second_pass),
            "classes",
        )
        component_ids = classes.groupBy("component").agg(
            F.min("class_id").alias("component_id")
        )
        grouped = _expand_to_documents(
            members,
            skew_aware_join(classes, component_ids, "component"),
            "component_id",
        )
        return workspace.keep(grouped, "near-duplicates")


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and the documents that have each set.

    Returns the pairs (``left_id`` < ``right_id`` as class ids, and ``jaccard``) and the membership
    (``doc_id``, ``n_shingles``, ``class_id``). Shingling and edge cases are the same as in
    ``find_near_duplicate_groups``. Unlike the groups, the number of pairs grows quadratically with
    the size of a near-duplicate cluster.
    """
    with Workspace(docs.sparkSession) as workspace:
        members, sets = _build_shingle_sets(docs, width, percent)
        tiles = _build_exhaustive_tiles(sets, _extract_prefixes(sets, percent))
        links = _join_tiles(tiles, percent, spanning=False)
        classes = materialize(_assign_class_ids(members), "classes")
        class_links = links.join(classes.toDF("a", "one"), "a").join(
            classes.toDF("b", "other"), "b"
        )
        pairs = class_links.select(
            F.least("one", "other").alias("left_id"),
            F.greatest("one", "other").alias("right_id"),
            "jaccard",
        ).distinct()
        return workspace.keep(pairs, "pairs"), workspace.keep(
            _expand_to_documents(members, classes), "members"
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows that share an id are treated as one document: all are dropped if any of them belongs to a
    group with a smaller id; otherwise exactly one is kept. Rows with a null id cannot be identified
    and are always kept.
    """
    groups = find_near_duplicate_groups(docs, width, percent)
    duplicate_ids = groups.filter(F.col("doc_id") > F.col("component_id")).select(
        "doc_id"
    )
    repeated_ids = (
        groups.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    repeated_ids = materialize(
        exclude_doc_ids(repeated_ids.select("doc_id"), duplicate_ids), "repeated-ids"
    )
    unique_docs = exclude_doc_ids(
        docs, materialize(duplicate_ids.unionByName(repeated_ids), "dropped-ids")
    )
    if repeated_ids.isEmpty():
        return unique_docs
    first_row = F.min_by(F.struct("*"), F.coalesce("text", F.lit("")))
    row_col = temp_column_name("row")
    repeated_docs = docs.join(repeated_ids, "doc_id", "left_semi").groupBy("doc_id")
    return unique_docs.unionByName(
        repeated_docs.agg(first_row.alias(row_col)).select(f"{row_col}.*")
    )


def _build_shingle_sets(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``set_id`` and ``size``, and the distinct sets that could have a match."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent from 1 to 100")
    with Workspace(docs.sparkSession) as workspace:
        corpus = Corpus(docs)
        counts = corpus.join_counts(partial(_count_shingles, width=width))
        build_sets = partial(_build_ordered_sets, width=width, percent=percent)
        doc_sets = workspace.keep(
            corpus.per_block([counts], build_sets, _SET_SCHEMA), "shingle-sets"
        )
    first_values = (F.first(name).alias(name) for name in ("size", "tokens", "anchors"))
    sets = (
        doc_sets.filter("reach > 1")
        .groupBy("set_id", "reach")
        .agg(F.count("*").alias("n"), *first_values)
    )
    sets = sets.filter("reach > n").drop("reach", "n")
    weight = F.greatest(F.size("tokens"), F.lit(TILE_TOKENS // TILE_SETS)) / TILE_TOKENS
    sets = materialize(sets.withColumn("weight", weight), "distinct-sets")
    return doc_sets.select("doc_id", "set_id", "size"), sets


def _extract_shingles(block: Block, width: int) -> Occurrences:
    doc_indices = block.owners()
    is_complete = block.places() >= np.minimum(block.lengths, width)[doc_indices] - 1
    return Occurrences.of(block.ngrams(width)[is_complete], doc_indices[is_complete])


def _count_shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's distinct shingles and their document frequencies within the block."""
    occurrences = _extract_shingles(block, width)
    return occurrences.keys[occurrences.new_key], np.bincount(
        (np.cumsum(occurrences.new_key) - 1)[occurrences.new_owner]
    )


def _build_ordered_sets(
    block: Block, counts: list[np.ndarray], width: int, percent: int
) -> pa.Table:
    """Encode each document's shared shingles as tokens that sort in the global, rarest-first order.

    ``reach`` is the highest document frequency that at least ``percent`` of a set's shingles attain.
    A set can have a match only if this exceeds the number of documents with that exact set.
    """
    occurrences = _extract_shingles(block, width)
    doc_indices = occurrences.owners[occurrences.new_owner]
    doc_order = np.argsort(doc_indices, kind="stable")
    sizes = np.bincount(doc_indices, minlength=len(block.lengths))
    offsets = np.cumsum(sizes)[:-1]
    doc_freqs = counts[0][np.cumsum(occurrences.new_key) - 1][occurrences.new_owner][
        doc_order
    ]
    set_ids, reaches, tokens, anchors = [], [], [], []
    shingles = occurrences.keys[occurrences.new_owner][doc_order]
    for keys, freqs in zip(np.split(shingles, offsets), np.split(doc_freqs, offsets)):
        reaches.append(
            np.sort(freqs)[len(freqs) * (100 - percent) // 100] if len(freqs) else 0
        )
        is_shared = (freqs > 1) & (reaches[-1] > 1)
        hashes = (keys[is_shared] >> np.uint64(64 - _HASH_BITS)).view(np.int64)
        frequency_bucket = (2 * np.log2(freqs[is_shared])).astype(np.int64)
        set_ids.append(xxhash.xxh3_128_digest(keys.tobytes()) if len(keys) else None)
        tokens.append(np.sort(frequency_bucket << _HASH_BITS | hashes))
        anchors.append(hashes[:2])
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "set_id": pa.array(set_ids, pa.binary()),
            "size": sizes,
            "reach": pa.array(reaches, pa.int64()),
            "tokens": pa.array(tokens, pa.list_(pa.int64())),
            "anchors": pa.array(anchors, pa.list_(pa.int64())),
        }
    )


def _likely_tiles(sets: DataFrame) -> DataFrame:
    """Assign each set to one tile per anchor: its two smallest hashes, which near-duplicates often share.

    A hot anchor is salted across many tiles, and the other anchor connects those tiles.
    """
    set_anchors = sets.select("set_id", "weight", F.explode("anchors").alias("anchor"))
    anchor_stats = set_anchors.groupBy("anchor").agg(
        F.count("*").alias("n"), F.ceil(F.sum("weight")).alias("pieces")
    )
    salt = F.pmod(F.xxhash64("set_id", "anchor"), F.col("pieces"))
    assignments = skew_aware_join(
        set_anchors, anchor_stats.filter("n > 1"), "anchor"
    ).select(
        "set_id",
        F.col("set_id").alias("component"),
        F.concat_ws(":", "anchor", salt).alias("tile"),
        F.lit(True).alias("stored"),
        F.lit(True).alias("probing"),
    )
    return assignments.join(sets, "set_id")


def _prefix_length(numerator: int, denominator: int) -> Column:
    """Return the prefix length that must contain a common token, given a minimum overlap fraction."""
    min_overlap = F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")
    return (F.size("tokens") - min_overlap + 1).cast("int")


def _extract_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set as a singleton component, with only the prefix tokens used for grouping."""
    return sets.select(
        "set_id",
        F.col("set_id").alias("component"),
        "weight",
        _prefix_length(2 * percent, 100 + percent).alias("head_length"),
        F.slice("tokens", 1, _prefix_length(percent, 100)).alias("prefix"),
    )


def _build_candidate_groups(prefixes: DataFrame) -> DataFrame:
    """Build candidate groups that cover every pair of similar sets from different components.

    The first common token of such a pair is in both prefixes, and in the even shorter indexing
    prefix (the head) of the smaller set, which is therefore flagged as ``head``. Tokens with the
    same most frequent component, their ``owner``, form one group, so a set is shuffled once per
    owner rather than once per token.
    """
    postings = prefixes.select("*", F.posexplode("prefix").alias("place", "token"))
    postings = postings.withColumn("head", F.col("place") < F.col("head_length"))
    shared_tokens = (
        postings.groupBy("token", "component")
        .agg(F.count("*").alias("n"), F.max("head").alias("head"))
        .groupBy("token")
        .agg(
            F.max(F.struct("n", "component"))["component"].alias("owner"),
            ((F.count("*") > 1) & F.max("head")).alias("contested"),
        )
        .filter("contested")
    )
    candidates = postings.join(
        materialize(shared_tokens.select("token", "owner"), "contested"), "token"
    )
    candidates = candidates.groupBy("owner", "set_id", "component", "weight").agg(
        F.max("head").alias("head")
    )
    return materialize(candidates, "meetings")


def _build_exhaustive_tiles(sets: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Build tiles that pair each bucket of a group's ``head`` sets with each bucket of all its members.

    Buckets of the owning component have negative ids and are not paired with each other.
    """
    members = _build_candidate_groups(prefixes)
    is_owner = F.col("component") == F.col("owner")
    is_head = F.col("head")

    def count_buckets(condition: Column) -> Column:
        weights = (
            F.when(condition & subset, F.col("weight")).otherwise(0)
            for subset in (is_owner, ~is_owner)
        )
        n_own, n_other = (F.ceil(F.sum(weight)) for weight in weights)
        return F.struct(n_own.alias("own"), n_other.alias("other"))

    bucket_counts = members.groupBy("owner").agg(
        count_buckets(is_head).alias("heads"), count_buckets(F.lit(True)).alias("all")
    )
    members = skew_aware_join(members, bucket_counts, "owner")

    def assign_tiles(
        rows: DataFrame, side: str, opposite_side: str, stored: bool
    ) -> DataFrame:
        set_hash = F.xxhash64("set_id")
        bucket = F.when(
            is_owner, -1 - F.pmod(set_hash, F.col(f"{side}.own"))
        ).otherwise(F.pmod(set_hash, F.col(f"{side}.other")))
        first = F.when(is_owner, 0).otherwise(-F.col(f"{opposite_side}.own"))
        last = F.col(f"{opposite_side}.other") - 1
        replicated = rows.withColumn(
            "faced", F.explode(F.when(first <= last, F.sequence(first, last)))
        )
        tile_coords = (bucket, "faced") if stored else ("faced", bucket)
        return replicated.select(
            "set_id",
            "component",
            F.concat_ws(":", F.hex("owner"), *tile_coords).alias("tile"),
            F.lit(stored).alias("stored"),
            F.lit(not stored).alias("probing"),
        )

    build_side = assign_tiles(members.filter(is_head), "heads", "all", stored=True)
    probe_side = assign_tiles(members, "all", "heads", stored=False)
    return build_side.unionByName(probe_side).join(sets, "set_id")


def _join_tiles(tiles: DataFrame, percent: int, spanning: bool) -> DataFrame:
    """Return links (``a``, ``b``) between components; with ``spanning``, a spanning forest per tile."""

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"a": pa.binary(), "b": pa.binary(), "jaccard": pa.float64()}
        )
        links = []
        for _, rows in groupby(iter_rows(batches), key=lambda row: row["tile"].as_py()):
            links.extend(_find_links_in_tile(list(rows), percent, spanning))
            if len(links) >= 10_000:
                yield pa.RecordBatch.from_pylist(links, schema)
                links = []
        yield pa.RecordBatch.from_pylist(links, schema)

    rows = tiles.select("tile", "stored", "probing", "component", "size", "tokens")
    sorted_rows = rows.repartition("tile").sortWithinPartitions("tile", "component")
    return sorted_rows.mapInArrow(join_partition, "a binary, b binary, jaccard double")


def _find_links_in_tile(
    rows: list[dict], percent: int, spanning: bool
) -> Iterator[dict]:
    sets = [
        SortedSet(row["size"].as_py(), row["tokens"].values.to_numpy()) for row in rows
    ]
    components = [row["component"].as_py() for row in rows]
    stored = [i for i, row in enumerate(rows) if row["stored"].as_py()]
    probes = np.array(
        [i for i, row in enumerate(rows) if row["probing"].as_py()], dtype=np.int64
    )
    labels = np.array([components.index(component) for component in components])
    results = find_similar_sets(
        [sets[i] for i in stored], [sets[i] for i in probes], percent
    )
    for stored_index, matches, overlaps in results:
        left = stored[stored_index]
        unconnected = labels[probes[matches]] != labels[left]
        for right, overlap in zip(
            probes[matches[unconnected]].tolist(), overlaps[unconnected].tolist()
        ):
            if labels[right] == labels[left]:
                continue
            if spanning:
                labels[labels == labels[right]] = labels[left]
            jaccard = overlap / (sets[left].size + sets[right].size - overlap)
            yield {"a": components[left], "b": components[right], "jaccard": jaccard}


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    merged = rows.join(components.toDF("component", "merged"), "component", "left")
    return merged.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _assign_class_ids(members: DataFrame) -> DataFrame:
    non_empty = members.filter(F.col("set_id").isNotNull())
    return non_empty.groupBy("set_id").agg(F.min("doc_id").alias("class_id"))


def _expand_to_documents(
    members: DataFrame, classes: DataFrame, *extra_id_cols: str
) -> DataFrame:
    id_cols = (
        F.coalesce(name, "doc_id").alias(name) for name in (*extra_id_cols, "class_id")
    )
    joined = members.join(classes, "set_id", "left")
    return joined.select("doc_id", F.col("size").alias("n_shingles"), *id_cols)
