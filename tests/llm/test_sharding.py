"""Test sharding against a sequential best-fit-decreasing reference implementation."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from raincheck.llm.bin_packing import best_fit_decreasing, capacity_for
from raincheck.llm.sharding import pack_shards, write_shards
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_overlapping_documents,
    generate_text,
)

ROWS = [
    *generate_overlapping_documents(1, 150, 20),
    *((20_000 + n, f"{n:04}") for n in range(700)),
]


def pack_sequentially(sizes, capacity: int) -> list[list[int]]:
    bins = []
    for size in sorted(sizes, reverse=True):
        if candidate_bins := [items for items in bins if sum(items) + size <= capacity]:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def get_packed_group_sizes(spark, rows, **options) -> list[list[int]]:
    """Return each shard's group sizes, asserting that rows are preserved and no group is split."""
    packed_rows = pack_shards(
        documents(spark, rows), F.md5("text"), F.length("text"), **options
    ).collect()
    assert sort_rows(row[:2] for row in packed_rows) == sort_rows(rows)
    assert {row["group"] for row in packed_rows} == {"group"}
    slots_by_shard = defaultdict(list)
    group_sizes = defaultdict(Counter)
    for row in packed_rows:
        slots_by_shard[row.shard].append(row.slot)
        group_sizes[row.shard][row.text] += len(row.text or " ")
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sum(map(len, group_sizes.values())) == len({text for _, text in rows})
    return [
        sorted(group_sizes[shard].values(), reverse=True)
        for shard in range(len(group_sizes))
    ]


@settings(max_examples=300)
@given(
    st.lists(st.integers(1, 40), max_size=120), st.integers(1, 60), st.integers(1, 9)
)
def test_histogram_packing_matches_sequential_packing(sizes, capacity, num_shards):
    histogram = sorted(Counter(sizes).items(), reverse=True)
    bins = defaultdict(list)
    for entry_index, start, end, bin_id in best_fit_decreasing(histogram, capacity):
        bins[bin_id] += [histogram[entry_index][0]] * (end - start)
    assert list(bins.values()) == pack_sequentially(sizes, capacity)
    assert (
        len(pack_sequentially(sizes, capacity_for(histogram, num_shards))) <= num_shards
    )


def test_fixed_capacity_shards_match_best_fit_decreasing(spark):
    shards = get_packed_group_sizes(spark, ROWS, capacity=400)
    assert shards == pack_sequentially(
        [size for shard in shards for size in shard], 400
    )


def test_isolates_oversized_groups_and_balances_remaining_shards(spark):
    hot_key_rows = [(30_000 + n, "the same text everywhere") for n in range(500)]
    shards = get_packed_group_sizes(
        spark, [*ROWS, *hot_key_rows, (7, generate_text(0, 100_000))], shards=8
    )
    shard_sizes = list(map(sum, shards[2:]))
    assert list(map(len, shards[:2])) == [1, 1]
    assert len(shard_sizes) == 6 and max(shard_sizes) - min(shard_sizes) <= 20


def test_written_shards_are_in_slot_order(spark, tmp_path):
    packed_df = pack_shards(
        documents(spark, ROWS[:50]), F.col("doc_id"), F.lit(1), shards=2
    )
    write_shards(packed_df, str(tmp_path / "shards"))
    first_shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=0"))
    assert [row.slot for row in first_shard_df.collect()] == list(range(25))


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_shards(documents(spark, []), F.md5("text"), F.lit(1), shards=8).collect()
        == []
    )
