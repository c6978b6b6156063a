import zlib
from collections import Counter

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from ascentry.llm import queries, sharding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_documents,
    add_conflicting_columns,
)
from tests.support import collect_sorted, get_physical_plan

ROWS = [(i, generate_text(i, 10 + i % 90)) for i in range(3000)]
DUPLICATE_ROWS = [(-i, generate_text(-1, 60)) for i in range(1, 1501)]


def get_shard_sizes(records, slot_map):
    sharded_df = sharding.assign_shards(records, slot_map)
    return [size for _, size in collect_sorted(sharded_df.groupBy("shard").sum("size"))]


@settings(deadline=None)
@given(st.lists(st.integers(0, 100), min_size=9), st.integers(1, 9), st.integers(1, 9))
def test_shard_imbalance_is_bounded_by_largest_slot(
    slot_sizes, old_shard_count, new_shard_count
):
    old_owners = sharding.rebalance_slots(
        [-1] * len(slot_sizes), slot_sizes, old_shard_count, 0
    )
    new_owners = sharding.rebalance_slots(old_owners, slot_sizes, new_shard_count, 0)
    shard_sizes = [
        sum(n for n, owner in zip(slot_sizes, new_owners) if owner == shard)
        for shard in range(new_shard_count)
    ]
    assert set(new_owners) <= set(range(new_shard_count))
    assert max(shard_sizes) - min(shard_sizes) <= max(slot_sizes)


def test_rebalancing_moves_few_slots_and_keeps_every_version(spark, tmp_path):
    records = sharding.measure(documents(spark, ROWS))
    map_dir = str(tmp_path / "map")
    initial_map = sharding.rebalance(records, map_dir, 8)
    assert sharding.rebalance(records, map_dir, 8) == initial_map

    scaled_up_map = sharding.rebalance(records, map_dir, 9)
    assert {
        scaled_up_map.owners[slot] for slot in scaled_up_map.moved_slots(initial_map)
    } == {8}
    scaled_down_map = sharding.rebalance(records, map_dir, 6)
    assert {
        scaled_up_map.owners[slot]
        for slot in scaled_down_map.moved_slots(scaled_up_map)
    } == {6, 7, 8}
    for version, slot_map in enumerate(
        (initial_map, scaled_up_map, scaled_down_map), start=1
    ):
        shard_sizes = get_shard_sizes(records, slot_map)
        assert len(shard_sizes) == slot_map.shards
        assert max(shard_sizes) < 1.02 * min(shard_sizes)
        assert sharding.read_slot_map(spark, map_dir, version) == slot_map


def reference_slot(doc_id, text):
    """Compute the slot with Spark's chained xxhash64: each hash seeds the next, starting from 42."""
    hash_value = 42
    for value in (doc_id, xxhash.xxh64_intdigest(text.encode(), 42)):
        hash_value = xxhash.xxh64_intdigest(
            (value % 2**64).to_bytes(8, "little"), hash_value
        )
    return hash_value % sharding.NUM_SLOTS


def test_slots_and_slot_map_match_reference_on_skewed_texts(spark, tmp_path):
    rows = ROWS + DUPLICATE_ROWS
    slot_sizes = Counter()
    for doc_id, text in rows:
        slot_sizes[reference_slot(doc_id, text)] += len(text.encode()) + 1
    owners = [slot % 8 for slot in range(sharding.NUM_SLOTS)]
    shard_sizes = [0] * 8
    for slot in sorted(slot_sizes, key=lambda slot: (-slot_sizes[slot], slot)):
        owners[slot] = shard_sizes.index(min(shard_sizes))
        shard_sizes[owners[slot]] += slot_sizes[slot]

    records = sharding.measure(documents(spark, rows))
    slot_map = sharding.rebalance(records, str(tmp_path), 8)
    assert slot_map.owners == owners
    assert get_shard_sizes(records, slot_map) == shard_sizes and max(
        shard_sizes
    ) < 1.02 * min(shard_sizes)
    slots = collect_sorted(
        sharding.assign_shards(records, slot_map), "doc_id", "virtual_slot"
    )
    assert slots == collect_sorted(
        (doc_id, reference_slot(doc_id, text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("by_text, homes", [(False, 8), (True, 1)])
def test_slot_assignment_is_independent_of_other_records(
    spark, tmp_path, by_text, homes
):
    def shard_rows(rows):
        records = sharding.measure(documents(spark, rows))
        slot_map = sharding.rebalance(records, str(tmp_path), 8, by_text=by_text)
        return sharding.assign_shards(records, slot_map)

    before_df = shard_rows(ROWS + DUPLICATE_ROWS[:10])
    after_df = shard_rows(ROWS + DUPLICATE_ROWS)
    assert set(collect_sorted(before_df, "doc_id", "virtual_slot")) < set(
        collect_sorted(after_df, "doc_id", "virtual_slot")
    )
    assert len(set(collect_sorted(after_df.filter("doc_id < 0"), "shard"))) == homes


def test_assigns_positions_and_writes_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "é" * 2_000_000),
        (None, "x"),
        *[(30, "again")] * 3,
    ]
    records = sharding.measure(add_conflicting_columns(documents(spark, rows)))
    slot_map = sharding.rebalance(records, str(tmp_path / "map"), 3)
    numbered_df = sharding.assign_shard_positions(
        sharding.assign_shards(records, slot_map)
    )
    sharding.write_shards(numbered_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    expected = [
        (doc_id, len((text or "").encode()) + 1, "mine") for doc_id, text in rows
    ]
    assert collect_sorted(stored_df, "doc_id", "size", "lane") == collect_sorted(
        expected
    )
    counts = collect_sorted(stored_df.groupBy("shard").count())
    assert collect_sorted(stored_df, "shard", "position") == [
        (s, i) for s, n in counts for i in range(n)
    ]


def test_empty_input_produces_uniform_slot_map(spark, tmp_path):
    records = sharding.measure(documents(spark, []))
    slot_map = sharding.rebalance(records, str(tmp_path), 8)
    assert Counter(slot_map.owners) == dict.fromkeys(range(8), 512)
    assert (
        sharding.assign_shard_positions(
            sharding.assign_shards(records, slot_map)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="shards"):
        sharding.rebalance(records, str(tmp_path), 0)


def test_shards_are_balanced_on_sample_corpus(spark, sample_data):
    result = queries.balanced_shards(spark, sample_data)
    texts = {
        r["doc_id"]: (r["text"] or "").encode()
        for r in load_sample_documents(sample_data)
    }
    expected = [
        (i, len(text) + 1, zlib.crc32(text), "bytes", None) for i, text in texts.items()
    ]
    assert (
        collect_sorted(result, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    counts = collect_sorted(result.groupBy("shard").count())
    assert collect_sorted(result, "shard", "slot") == [
        (s, i) for s, n in counts for i in range(n)
    ]
    shard_sizes = dict(collect_sorted(result.groupBy("shard").sum("size")))
    assert list(shard_sizes) == list(range(8))
    assert max(shard_sizes.values()) < 1.02 * min(shard_sizes.values())
    assert not any(
        keyword in get_physical_plan(result) for keyword in ("Python", "Arrow", "RDD")
    )
