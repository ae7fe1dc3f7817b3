"""Test the LLM queries on the sample data against values computed directly from its tables."""

import hashlib
import zlib
from collections import Counter, defaultdict
from itertools import cycle

import pytest
import xxhash

from sluicegate.llm import queries
from tests.llm.corpus import find_secret_spans, near_duplicate_groups, tokenize
from tests.support import Tables, assert_same_rows, collect_rows, sample_dir


@pytest.fixture(scope="module")
def docs():
    return Tables(sample_dir())["documents"]


def test_secret_counts_and_digests(spark, docs):
    expected = []
    for doc in docs:
        spans = find_secret_spans(doc["text"])
        counts = Counter(kind for kind, _, _ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (doc["doc_id"], counts["assign"], counts["access"], counts["hex"], digest)
        )
    secrets_df = queries.find_secrets(spark, sample_dir()).drop("spans", "n_random")
    assert_same_rows(collect_rows(secrets_df), expected)


def test_near_duplicate_groups(spark):
    data_dir = sample_dir("sf0.001")
    rows = [(doc["doc_id"], doc["text"]) for doc in Tables(data_dir)["documents"]]
    groups_df = queries.group_near_duplicates(spark, data_dir).drop("class_id")
    assert_same_rows(collect_rows(groups_df), near_duplicate_groups(rows))


def test_finds_all_verbatim_leaks_with_few_false_positives(spark, docs):
    items = [item["text"] for item in Tables(sample_dir())["benchmark"]]
    leaked_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    report = collect_rows(queries.find_benchmark_leaks(spark, sample_dir()))
    flagged_ids = {doc_id for doc_id, contaminated, *_ in report if contaminated}
    assert len(report) == len(docs)
    assert (
        leaked_ids
        and leaked_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(leaked_ids)
    )


def test_each_source_is_within_half_a_document_of_its_target(spark, docs):
    sizes = {doc["doc_id"]: len(tokenize(doc["text"])) for doc in docs}
    by_source = defaultdict(list)
    mix = collect_rows(queries.mix_sources(spark, sample_dir()))
    for doc_id, size, source_size, target, sampled_size, source in mix:
        assert size == sizes[doc_id] and sampled_size in (0, size, 2 * size)
        by_source[source, source_size, target].append((size, sampled_size))
    assert sum(target for _, _, target in by_source) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    for (_, source_size, target), size_pairs in by_source.items():
        doc_sizes, sampled_size = zip(*size_pairs)
        assert (
            sum(doc_sizes) == source_size
            and abs(sum(sampled_size) - target) <= max(doc_sizes) / 2 + 1
        )


def test_targets_are_weighted_shares_with_excess_redistributed(spark, docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(tokenize(doc["text"]))
    weights, targets = dict(zip(sorted(sizes), cycle([3, 1, 2]))), {}
    while weights:
        per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        shares = {source: weight * per_weight for source, weight in weights.items()}
        targets |= {
            s: 2 * sizes[s] for s in shares if shares[s] > 2 * sizes[s]
        } or shares
        weights = {
            source: weights[source] for source in weights if source not in targets
        }
    targets_df = (
        queries.mix_sources(spark, sample_dir()).select("source", "target").distinct()
    )
    assert dict(collect_rows(targets_df)) == pytest.approx(targets)


def test_slot_assignment_is_derived_from_doc_id_hash(spark):
    assignments = queries.shard_documents(spark, sample_dir()).collect()
    for row in assignments:
        digest = xxhash.xxh64_intdigest(
            row.doc_id.to_bytes(8, "little", signed=True), seed=42
        )
        assert row.virtual_slot == digest % 8192
    shard_by_slot, row_counts = {}, Counter()
    for row in sorted(assignments, key=lambda row: (row.virtual_slot, row.doc_id)):
        assert shard_by_slot.setdefault(row.virtual_slot, row.shard) == row.shard
        assert row.slot == row_counts[row.shard]
        row_counts[row.shard] += 1


def test_shards_are_balanced(spark, docs):
    assignments = collect_rows(queries.shard_documents(spark, sample_dir()))
    texts = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:3] for row in assignments], expected)
    loads = Counter()
    for _, size, _, _, shard, *_ in assignments:
        loads[shard] += size
    assert sorted(loads) == list(range(24)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )
