"""Test SimHash near-duplicate groups against brute-force pairwise fingerprint comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from raincheck.llm import golay
from raincheck.llm.components import connected_components
from raincheck.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    choose_exact_blocks,
    find_near_duplicates,
)
from raincheck.runtime.scratch import materialize
from tests.llm.corpus import (
    BOUNDARY_ID_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
)


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def find_roots_brute_force(fingerprints, max_distance: int) -> dict[int, int]:
    roots = {value: value for value in fingerprints}
    for left, right in combinations(list(roots), 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and roots[
            left
        ] != roots[right]:
            low, high = sorted((roots[left], roots[right]))
            roots = {
                value: low if root == high else root for value, root in roots.items()
            }
    return roots


def corpus() -> list[tuple[int | None, str | None]]:
    texts = [
        f"{generate_text(seed, 150)} {generate_text(n, n % 9)}"
        for seed in range(5)
        for n in range(15)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "One",
        "a b c d e",
        "A  b\nc d E",
        generate_text(9, 40_000),
        generate_text(9, 39_999),
    ]
    edge_case_id_rows = [
        (None, texts[0]),
        (None, "unnamed"),
        (500, "twice"),
        (500, "twice"),
        (500, "other"),
    ]
    return [*enumerate(texts, start=-3), *edge_case_id_rows]


def test_near_duplicate_groups_match_brute_force(spark):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in corpus()]
    roots = find_roots_brute_force([value for _, value in fingerprints], 4)
    expected = []
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if roots[other_value] == roots[value]
        ]
        component_id = min((n for n in member_ids if n is not None), default=None)
        expected.append((doc_id, value, component_id, len(member_ids)))
    assert len(set(roots.values())) < len(roots) - 20

    docs_df = documents(spark, corpus())
    assert sort_rows(find_near_duplicates(docs_df).collect()) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(
        (row.doc_id, roots[simhash(row.text)]) for row in deduplicated_df.collect()
    ) == (
        sort_rows(
            {(component_id, roots[value]) for _, value, component_id, _ in expected}
        )
    )


@pytest.mark.parametrize(
    "distance, exact_blocks", [(0, 1), (2, 1), (4, 1), (4, 2), (4, 3), (7, 1)]
)
def test_fingerprints_within_hamming_distance_share_join_key(distance, exact_blocks):
    rng = np.random.default_rng(distance)
    left = rng.integers(-(2**63), 2**63, 3000)
    right = left ^ np.bitwise_or.reduce(1 << rng.integers(0, 64, (distance, len(left))))
    right_to_left = dict(zip(right.tolist(), left.tolist()))
    matched = set()
    key_scheme = golay.key_layouts(distance, exact_blocks), golay.error_patterns()
    for left_batch, right_batch in zip(
        golay.fuzzy_keys(left, *key_scheme), golay.fuzzy_keys(right, *key_scheme)
    ):
        remapped = zip(
            right_batch[0].tolist(), map(right_to_left.get, right_batch[1].tolist())
        )
        matched |= {
            value
            for _, value in set(zip(*map(np.ndarray.tolist, left_batch))).intersection(
                remapped
            )
        }
    assert matched == set(left.tolist())


def test_exact_block_count_increases_with_corpus_size():
    assert [choose_exact_blocks(10**power, 4) for power in (3, 10, 12)] == [1, 2, 3]


def test_splitting_skewed_bucket_preserves_components(spark):
    rng = random.Random(4)
    fingerprints = list(
        {sum(1 << bit for bit in rng.sample(range(63), 4)) ^ -77 for _ in range(90)}
    )
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    roots = dict(
        connected_components(
            link_similar_fingerprints(fingerprints_df, 4, 2, slice_size=8)
        ).collect()
    )
    assert {
        value: roots.get(value, value) for value in fingerprints
    } == find_roots_brute_force(fingerprints, 4)


def test_keys_are_not_broadcast_even_for_small_fingerprint_files(spark, capsys):
    fingerprints_df = materialize(
        spark.range(50).select(F.xxhash64("id").alias("fingerprint"))
    )
    edges_df = link_similar_fingerprints(fingerprints_df, 4, 1, slice_size=8)
    assert edges_df.collect() == []
    edges_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_find_near_duplicates_uses_sort_merge_join_for_keys(spark, capsys, monkeypatch):
    def explain_and_find_components(edges_df):
        edges_df.explain()
        return connected_components(edges_df)

    monkeypatch.setattr(
        "raincheck.llm.simhash.connected_components", explain_and_find_components
    )
    groups_df = find_near_duplicates(
        documents(spark, [(1, "a b"), (2, "A  b"), (3, "c")])
    )
    assert dict(groups_df.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
    }
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_find_near_duplicates_broadcasts_only_hot_keys(spark, capsys, monkeypatch):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr("raincheck.llm.simhash.materialize", explain_and_materialize)
    groups_df = explain_and_materialize(
        find_near_duplicates(documents(spark, [(1, "a b"), (2, "A  b"), (3, "c")]))
    )
    assert dict(groups_df.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
    }
    broadcasts = re.findall(
        r"\) BroadcastExchange\nInput (.*)", capsys.readouterr().out
    )
    assert ["_hot" in columns for columns in broadcasts] == [True, True]


def test_long_chains_are_resolved_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    nodes = random.Random(0).sample(range(-500, 500), 200)
    chains = nodes[:150], nodes[150:]
    edges = [
        {"child": a, "parent": b} for chain in chains for a, b in zip(chain, chain[1:])
    ]
    components_df = connected_components(
        session.createDataFrame(pa.Table.from_pylist(edges))
    )
    assert dict(components_df.collect()) == {
        node: min(chain) for chain in chains for node in chain
    }


def test_boundary_ids_are_not_treated_as_null(spark):
    docs_df = documents(spark, BOUNDARY_ID_ROWS)
    rows_with_id = [row for row in BOUNDARY_ID_ROWS if row[0]]
    groups_df = find_near_duplicates(docs_df).select("fingerprint", "component_id")
    assert dict(groups_df.collect()) == {
        simhash(text): doc_id for doc_id, text in rows_with_id
    }
    deduplicated_df = drop_near_duplicates(docs_df).select("doc_id", "text")
    assert sort_rows(deduplicated_df.collect()) == sort_rows(rows_with_id)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
