"""Test nearest-neighbour search against brute-force pairwise scoring."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from raincheck.llm.kmeans_tree import fit_tree
from raincheck.llm.neighbours import build_index, search
from tests.llm.corpus import add_conflicting_columns


def embeddings(spark, rows):
    schema = pa.struct([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])
    return add_conflicting_columns(
        spark.createDataFrame(pa.Table.from_struct_array(pa.array(rows, schema)))
    )


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(25, 12))
    return centroids[rng.integers(0, 25, count)] + rng.normal(0, 0.4, (count, 12))


def test_search_reaches_target_recall_with_few_leaf_visits(spark):
    vectors = generate_clustered_vectors(3000)
    vectors[2000:] = vectors[0]
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(df, leaf_size=16, sample_rows=1000)
    result = search(
        index, df.where("vec_id % 10 = 0"), calibration_queries=150, block_rows=64
    )
    assert sum(index.leaf_sizes.values()) == 3000
    assert result.recall >= 0.95 and result.visits < len(index.leaf_sizes) / 3

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = sorted(result.neighbours.collect())
    hits = 0
    assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5] * 300
    for query_id, _, neighbour_id, score in neighbours:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        assert score == pytest.approx(scores[neighbour_id], abs=1e-12)
        scores[query_id] = -2
        hits += neighbour_id in np.argsort(-scores, kind="stable")[:5]
    assert hits / len(neighbours) >= 0.9
    assert [row.vec_id for row in neighbours if row.query_id == 2000] == [
        0,
        2001,
        2002,
        2003,
        2004,
    ]


def test_oversized_leaves_are_split_regardless_of_partitioning(spark):
    vectors = generate_clustered_vectors(3000)
    vectors[2000:] = vectors[0]
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    settings = {"branching": 4, "leaf_size": 16, "sample_rows": 100, "leaf_rows": 32}
    shallow_index = build_index(df, **settings, subtree_rows=0)
    deep_index, repartitioned_index = (
        build_index(input_df, **settings) for input_df in (df, df.repartition(5))
    )
    assert (
        deep_index.leaf_sizes == repartitioned_index.leaf_sizes
        and sum(deep_index.leaf_sizes.values()) == 3000
    )
    # Skip the largest leaf: it holds the identical vectors, which cannot be split.
    assert (
        sorted(deep_index.leaf_sizes.values())[-2]
        < sorted(shallow_index.leaf_sizes.values())[-2] / 3
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = search(deep_index, df.where("vec_id % 10 = 0")).neighbours.collect()
    top5_cutoffs = {
        query_id: np.sort(unit_vectors @ unit_vectors[query_id])[-6]
        for query_id in range(0, 3000, 10)
    }
    assert sum(
        row.score >= top5_cutoffs[row.query_id] - 1e-12 for row in neighbours
    ) >= 0.9 * 5 * len(top5_cutoffs)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    huge = [2.0**1000, 0.0]
    tiny = [-(2.0**-1000), 0.0]
    valid_rows = [
        (1, huge),
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (3, tiny),
        (3, [5.0, 5.0]),
    ]
    df = embeddings(
        spark, [*enumerate(invalid_vectors, start=10), (None, [1.0, 0.0]), *valid_rows]
    )
    neighbours_df = search(build_index(df, leaf_size=1), df).neighbours
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (1, 1, 2, 0.6),
        (1, 2, 3, -1.0),
        (2, 1, 1, 0.6),
        (2, 2, 3, -0.6),
        (3, 1, 2, -0.6),
        (3, 2, 1, -1.0),
    ]


def test_traversal_starts_at_assigned_leaf_and_visits_all_leaves():
    unit_vectors = generate_clustered_vectors(500)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    tree = fit_tree(unit_vectors, branching=3, leaf_size=10, seed=0)
    leaves = np.flatnonzero(np.diff(tree.children) == 0).tolist()
    for vector, assigned_leaf in zip(unit_vectors[:50], tree.leaves_of(unit_vectors)):
        visit_order = list(tree.best_bins_first(vector))
        assert visit_order[0] == assigned_leaf and sorted(visit_order) == leaves


def test_grafting_subtree_splits_only_target_leaf():
    unit_vectors = generate_clustered_vectors(500)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    base_tree = fit_tree(unit_vectors, branching=3, leaf_size=100, seed=0)
    before = base_tree.leaves_of(unit_vectors)
    subtree = fit_tree(
        unit_vectors[before == before[0]], branching=3, leaf_size=5, seed=0
    )
    after = base_tree.grafted({before[0]: subtree}).leaves_of(unit_vectors)
    expected = np.where(before == before[0], -subtree.leaves_of(unit_vectors), before)
    assert (
        len(set(zip(expected, after)))
        == len(set(expected))
        == len(set(after))
        > len(set(before))
    )


def test_empty_input_returns_no_rows(spark):
    df = embeddings(spark, [])
    assert search(build_index(df), df).neighbours.collect() == []
