"""Tests for exact deduplication against a pure-Python reference implementation."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from raincheck.llm import exact_dedup
from raincheck.llm.exact_dedup import (
    COLLISION,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    BOUNDARY_ID_ROWS,
    documents,
    sort_rows,
    generate_overlapping_documents,
    generate_text,
)

LONG_TEXT = generate_text(1, 200_000)
HOT_KEY_ROWS = [(20_000 + n, "the same everywhere") for n in range(150)]
ROWS = [
    *HOT_KEY_ROWS[:70],
    *generate_overlapping_documents(1, 200, 8),
    *HOT_KEY_ROWS[70:],
    (1, LONG_TEXT),
    (2, LONG_TEXT),
    (3, LONG_TEXT + " "),
]


def expected(rows, pick):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = pick((n for n in ids if n is not None), default=None)
        digest = hashlib.sha256(text.encode())
        for index, doc_id in enumerate(ids):
            yield doc_id, canonical_id, len(ids), index == ids.index(
                canonical_id
            ), digest.hexdigest()


@pytest.mark.parametrize("pick, fan_in", [(min, 16), (max, 2)])
def test_maps_every_row_to_its_canonical_id(spark, pick, fan_in):
    docs_df = documents(spark, ROWS).repartition(7)
    flagged_df = find_exact_duplicates(docs_df, keep_largest=pick is max, fan_in=fan_in)
    assert sort_rows(flagged_df.collect()) == sort_rows(expected(ROWS, pick))


def test_deduplication_keeps_one_unchanged_row_per_text(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and {row[2:] for row in rows} == {
        tuple(CONFLICTING_COLUMNS)
    }
    assert sort_rows(row[:1] for row in rows) == sort_rows(
        row[:1] for row in expected(ROWS, min) if row[3]
    )
    assert len({row.text or "" for row in rows}) == len(rows)


@pytest.mark.parametrize("pick", [min, max])
def test_boundary_ids_are_not_treated_as_null(spark, pick):
    docs_df = documents(spark, BOUNDARY_ID_ROWS)
    flagged_df = find_exact_duplicates(docs_df, keep_largest=pick is max)
    assert sort_rows(flagged_df.collect()) == sort_rows(
        expected(BOUNDARY_ID_ROWS, pick)
    )
    deduplicated_df = drop_exact_duplicates(docs_df, keep_largest=pick is max).select(
        "doc_id", "text"
    )
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        row for row in BOUNDARY_ID_ROWS if row[0]
    )


def test_digest_collision_raises(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "text_digest", lambda text: F.lit(bytes(32)))
    with pytest.raises(Exception, match=COLLISION):
        find_exact_duplicates(
            documents(spark, [(1, "left"), (2, "west")]), compare_texts=False
        )


def test_text_comparison_detects_collision_in_all_hashes(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "text_digest", lambda text: F.lit(bytes(32)))
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda c: F.lit(0) if str(c) == "text" else original_xxhash64(c)
    )
    docs_df = documents(spark, [(1, "left"), (2, "west")])
    assert drop_exact_duplicates(docs_df, compare_texts=False).count() == 1
    with pytest.raises(ValueError, match=COLLISION):
        drop_exact_duplicates(docs_df)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
