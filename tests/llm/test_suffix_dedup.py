"""Test byte-level substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

from itertools import accumulate
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from raincheck.llm.suffix_dedup import remove_repeated_bytes
from raincheck.llm.suffix_runs import merge_runs
from tests.llm.corpus import (
    BOUNDARY_ID_ROWS,
    documents,
    sort_rows,
    generate_overlapping_documents,
    generate_text,
    rank,
    find_true_runs,
)


def expected(rows, window: int):
    first_seen_rank = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        data = (text or "").encode()
        removal_mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if first_seen_rank.setdefault(
                data[start : start + window], rank(doc_id)
            ) < rank(doc_id):
                removal_mask[start : start + window] = [True] * window
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), find_true_runs(
            removal_mask
        ), retained_bytes


def assert_matches_reference(spark, rows, window: int, **options):
    actual = remove_repeated_bytes(documents(spark, rows), window, **options).collect()
    actual = [
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ]
    assert sort_rows(actual) == sort_rows(expected(rows, window))


@pytest.mark.parametrize(
    "window, common", [(50, 16_384), (50, 20), (7, 2), (1, 9), (300, 3)]
)
def test_removes_byte_spans_seen_in_lower_id_documents(spark, window, common):
    rows = generate_overlapping_documents(window, 120, 90) + [
        (20_000 + n, f"{n} {generate_text(7, 12)} {n}") for n in range(60)
    ]
    assert_matches_reference(
        spark, rows, window, common_documents=common, block_bytes=6000
    )


def test_finds_duplicates_at_end_of_long_texts(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, long_text),
        (2, generate_text(2, 50_000) + long_text[-50:]),
        (3, "a" * 500_000),
        (4, "a" * 300_000),
    ]
    assert_matches_reference(
        spark, [*rows, (5, long_text[-49:])], 50, block_bytes=100_000
    )


@settings(max_examples=300)
@given(st.lists(st.lists(st.text("\x00ab", max_size=5), min_size=1), min_size=1))
def test_loser_tree_merge_returns_sorted_order_and_lcp_array(runs):
    def compute_lcp_array(strings):
        return [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]

    runs = [sorted(text.encode() for text in run) for run in runs]
    strings = [string for run in runs for string in run]
    run_lcps = [length for run in runs for length in compute_lcp_array(run)]
    suffixes = [string[length:] for string, length in zip(strings, run_lcps)]
    offsets = (
        list(accumulate(map(len, items), initial=0)) for items in (suffixes, runs)
    )
    order, merged_lcps = merge_runs(run_lcps, b"".join(suffixes), *offsets)
    assert sorted(order) == list(range(len(strings)))
    assert [strings[n] for n in order] == sorted(strings)
    assert merged_lcps == compute_lcp_array(sorted(strings))


def test_stored_text_is_not_shuffled(spark):
    deduplicated_df = remove_repeated_bytes(documents(spark, [(1, "short")]))
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(receiver" in plan and "hashpartitioning(block" not in plan


def test_null_id_sorts_after_max_id(spark):
    near_max_id_rows = [(2**63 - n, f"highest alone {n} times over") for n in (2, 3, 5)]
    assert_matches_reference(
        spark, [*BOUNDARY_ID_ROWS, *near_max_id_rows], 9, block_bytes=40
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
