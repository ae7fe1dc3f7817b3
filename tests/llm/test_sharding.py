from collections import Counter, defaultdict

import pytest

from sluicegate.llm.sharding import SlotMap, balance_shards, with_position
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import collect_rows


@pytest.fixture
def docs(spark):
    duplicates = [(n, "one text in a third of all rows") for n in range(2000, 3000)]
    return make_documents_df(
        spark, [*((n, generate_text(n % 20, n % 90)) for n in range(2000)), *duplicates]
    )


def test_shards_have_balanced_bytes_and_contiguous_positions(docs, tmp_path):
    slot_map = balance_shards(docs, str(tmp_path), 24)
    loads = Counter()
    positions_by_shard = defaultdict(list)
    sharded_df = with_position(docs, slot_map).select("text", "shard", "position")
    for text, shard, position in collect_rows(sharded_df):
        loads[shard] += len(text.encode()) + 8
        positions_by_shard[shard].append(position)
    assert [loads[shard] for shard in range(24)] == slot_map.loads()
    assert max(loads.values()) < 1.01 * min(loads.values())
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_rebalancing_adds_a_version_and_minimizes_data_movement(spark, docs, tmp_path):
    map_dir = str(tmp_path)
    initial, unchanged, scaled_up, scaled_down = (
        balance_shards(docs, map_dir, n) for n in (8, 8, 9, 7)
    )
    assert unchanged.moved_since(initial) == []
    moved_bytes = sum(
        scaled_up.slot_bytes[slot] for slot in scaled_up.moved_since(unchanged)
    )
    assert moved_bytes < 1.1 * sum(scaled_up.slot_bytes) / 9
    assert all(max(m.loads()) < 1.01 * min(m.loads()) for m in (scaled_up, scaled_down))
    assert SlotMap.load(spark, map_dir) == scaled_down and scaled_down.version == 4
    assert SlotMap.load(spark, map_dir, version=1) == initial
    with pytest.raises(FileExistsError):
        initial.save(spark, map_dir)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_every_row_gets_a_unique_shard_position(spark, tmp_path, rows):
    docs = make_documents_df(spark, rows)
    sharded_df = with_position(docs, balance_shards(docs, str(tmp_path), 3))
    assert sharded_df.columns == [*docs.columns, "virtual_slot", "position"]
    assert len(set(collect_rows(sharded_df.select("shard", "position")))) == len(rows)
