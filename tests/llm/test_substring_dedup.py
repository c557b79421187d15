"""Test word-level substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from raincheck.llm import substring_dedup
from raincheck.llm.automaton import SuffixAutomaton
from raincheck.llm.substring_dedup import remove_repeated_words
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
    tokenized_rows = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_seen_rank = {}
    for doc_id, words in sorted(tokenized_rows, key=lambda row: rank(row[0])):
        removal_mask, seen = [False] * len(words), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen or first_seen_rank.setdefault(ngram, rank(doc_id)) < rank(
                doc_id
            ):
                removal_mask[start : start + window] = [True] * window
            seen.add(ngram)
        retained_words = [
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        ]
        yield doc_id, len(words), sum(removal_mask), find_true_runs(
            removal_mask
        ), retained_words


def assert_matches_reference(spark, rows, window: int, **options):
    actual = remove_repeated_words(documents(spark, rows), window, **options).collect()
    actual = [
        (*row[:3], list(map(tuple, row.spans)), row.text.encode().split())
        for row in actual
    ]
    assert sort_rows(actual) == sort_rows(expected(rows, window))


@pytest.mark.parametrize("window, broadcast_bytes", [(20, 1500), (5, 0), (1, 1 << 18)])
def test_removes_all_but_first_occurrence(spark, window, broadcast_bytes):
    rows = generate_overlapping_documents(window, 120, 70) + [
        (20_000 + n, f"{generate_text(7, 30)} {n}") for n in range(60)
    ]
    options = {
        "block_bytes": 8000,
        "shard_bytes": 2000,
        "broadcast_bytes": broadcast_bytes,
    }
    assert_matches_reference(spark, rows, window, **options)


def test_finds_duplicates_at_end_of_long_texts(spark):
    long_text = generate_text(1, 120_000)
    rows = [
        (1, long_text),
        (2, f"{generate_text(2, 50_000)} {long_text[-300:]}"),
        (3, "la " * 50_000),
    ]
    assert_matches_reference(spark, rows, 20, block_bytes=100_000)


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    original_word_hashes = substring_dedup._word_hashes
    monkeypatch.setattr(
        substring_dedup, "_word_hashes", lambda words: original_word_hashes(words) % 2
    )
    assert_matches_reference(
        spark, generate_overlapping_documents(3, 40, 30)[:-6], 4, block_bytes=2000
    )


def test_preserves_whitespace_of_retained_words(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "\tx\n\na  b\nc y \n")])
    assert sorted(row.text for row in remove_repeated_words(docs_df, 3).collect()) == [
        "\tx\n\ny \n",
        "a b c",
    ]


@settings(max_examples=200)
@given(st.lists(st.text("ab", max_size=12), max_size=4), st.text("abc", max_size=20))
def test_matching_statistics_returns_longest_match_lengths(passages, text):
    expected_lengths = [
        max(
            n
            for n in range(end + 1)
            if not n or any(text[end - n : end] in p for p in passages)
        )
        for end in range(1, len(text) + 1)
    ]
    assert (
        list(SuffixAutomaton.of(passages).matching_statistics(text)) == expected_lengths
    )


def test_null_id_sorts_after_max_id(spark):
    near_max_id_rows = [(2**63 - n, f"highest alone {n} times over") for n in (2, 3, 5)]
    assert_matches_reference(
        spark, [*BOUNDARY_ID_ROWS, *near_max_id_rows], 2, block_bytes=40
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_words(documents(spark, [])).collect() == []
