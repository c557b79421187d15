"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The top of the tree is fitted on a bounded sample, and tasks fit a subtree under each oversized
leaf, so the tree's depth grows with the corpus. Every vector is assigned to a leaf.

A search starts with calibration: it computes the exact neighbours of a bounded sample of queries
and increases the number of leaves to probe until best-bin-first traversal meets the target recall.
Each query is then routed to the blocks that contain its leaves. Blocks and query batches are
bounded in size to limit skew, so a large or frequently probed leaf is spread over many tasks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincheck.llm.arrays import to_matrix
from raincheck.llm.frames import bounded_sample
from raincheck.llm.kmeans_tree import KMeansTree, fit_tree
from raincheck.runtime.scratch import materialize, materialize_with_metrics
from raincheck.runtime.session import get_shuffle_partitions

# Rounding error in matrix products is not consistent, so near-ties are rescored pair by pair.
ROUNDING_MARGIN = 1e-9
SCORE_BATCH_SIZE = 1 << 20
_MATCH_DTYPE = np.dtype([("query_id", "i8"), ("id", "i8"), ("score", "f8")])
_MATCH_SCHEMA = "query_id long, id long, score double"


class VectorIndex(NamedTuple):
    """The indexed `rows` (id, vector, leaf), their k-means tree, and the row count of each leaf."""

    rows: DataFrame
    tree: KMeansTree
    leaf_sizes: dict[int, int]

    @property
    def width(self) -> int:
        return self.tree.centres.shape[1]


class SearchResult(NamedTuple):
    """The neighbours found, the number of leaves probed per query, and the calibrated recall."""

    neighbours: DataFrame
    visits: int
    recall: float


def build_index(
    vectors: DataFrame,
    branching: int = 8,
    leaf_size: int = 64,
    sample_rows: int = 32_768,
    leaf_rows: int = 1024,
    subtree_rows: int = 1 << 21,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Index all valid rows in a k-means tree whose top is fitted on at most `sample_rows` rows.

    Leaves with more than `leaf_rows` rows are split further. Their subtrees are fitted on a second
    sample of up to about `subtree_rows` rows in total and `sample_rows` per task. A node is split
    while it has more than `leaf_size` sampled rows, so the two samples bound the tree's size.

    Rows are dropped if the id is null or the vector is null, is all zeros, has a non-finite value,
    or does not have the most common dimension. Rows are deduplicated by id, keeping the vector that
    sorts first. Other columns are ignored. Empty input gives an index that returns no matches.
    """
    valid_df = materialize(_select_valid_vectors(vectors, id_col, vector_col))
    dim_counts = valid_df.groupBy(F.size("vector").alias("width")).count()
    dim, num_rows = dim_counts.orderBy(F.desc("count"), "width").first() or (1, 0)
    valid_df = valid_df.where(F.size("vector") == dim)
    sample = bounded_sample(valid_df, "id", sample_rows, num_rows).toArrow()
    fit = partial(fit_tree, branching=branching, leaf_size=leaf_size, seed=seed)
    index = _assign_to_leaves(valid_df, fit(_ScaledVectors.of(sample, dim).units))

    rate = min(leaf_size / leaf_rows, subtree_rows / max(num_rows, 1))
    sample_sizes = {
        leaf: min(size * rate, sample_rows) for leaf, size in index.leaf_sizes.items()
    }
    oversized = {
        leaf: math.ceil(size) for leaf, size in sample_sizes.items() if size > leaf_size
    }
    subtrees = _fit_subtrees(index, oversized, fit) if oversized else {}
    return (
        _assign_to_leaves(valid_df, index.tree.grafted(subtrees)) if subtrees else index
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    target_recall: float = 0.95,
    calibration_queries: int = 512,
    block_rows: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> SearchResult:
    """Find the approximate `k` nearest neighbours of each query.

    Each result row has `query_id`, a 1-based `rank`, the neighbour's id and `score`. The score is
    the cosine similarity of the original vectors in double precision, and ties go to the smaller
    id. A query never matches its own id, and gets fewer than `k` rows only if no more exist.
    Queries are validated as in `build_index`. At most `calibration_queries` of them are also
    searched by brute force, to determine how many leaves to probe for `target_recall`.
    """
    if min(k, calibration_queries, block_rows) < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "counts must be positive, and target_recall above 0 and at most 1"
        )
    valid_df = _select_valid_vectors(queries, id_col, vector_col).where(
        F.size("vector") == index.width
    )
    valid_df, metrics = materialize_with_metrics(valid_df, total=F.count("*"))
    sample = bounded_sample(
        valid_df, "id", calibration_queries, metrics["total"]
    ).toArrow()
    num_probes, recall = _calibrate(
        index, _ScaledVectors.of(sample, index.width), k, target_recall
    )
    top_k = _rank_top_k(_probe_leaves(index, valid_df, k, num_probes, block_rows), k)
    neighbours = top_k.select("query_id", "rank", F.col("id").alias(id_col), "score")
    return SearchResult(neighbours, num_probes, recall)


class _ScaledVectors(NamedTuple):
    """Vectors scaled by a power of two, so squaring cannot overflow and cosines are unchanged."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dim: int) -> _ScaledVectors:
        values = to_matrix(rows["vector"], dim)
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(
            rows["id"].to_numpy(), values, np.sqrt((values * values).sum(axis=1))
        )

    @property
    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]

    def take(self, indexer: np.ndarray | slice) -> _ScaledVectors:
        return self._make(field[indexer] for field in self)


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return df.where(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


def _assign_to_leaves(vectors: DataFrame, tree: KMeansTree) -> VectorIndex:
    def add_leaf_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.leaves_of(
                _ScaledVectors.of(batch, tree.centres.shape[1]).units
            )
            yield batch.append_column("leaf", pa.array(leaves))

    rows = materialize(
        vectors.mapInArrow(add_leaf_ids, "id long, vector array<double>, leaf long")
    )
    return VectorIndex(rows, tree, dict(rows.groupBy("leaf").count().collect()))


def _fit_subtrees(
    index: VectorIndex,
    sample_sizes: dict[int, int],
    fit: Callable[[np.ndarray], KMeansTree],
) -> dict[int, KMeansTree]:
    """Fit subtrees on about `sample_sizes[leaf]` rows each, omitting leaves that do not split."""
    dim = index.width

    def fit_subtree(sample: pa.Table) -> pa.Table:
        tree = fit(_ScaledVectors.of(sample.sort_by("id"), dim).units)
        arrays = {name: [values.ravel()] for name, values in tree._asdict().items()}
        return pa.table({"leaf": sample["leaf"][:1], **arrays})

    sample_sizes_df = index.rows.sparkSession.createDataFrame(
        [
            (leaf, sample_size, index.leaf_sizes[leaf])
            for leaf, sample_size in sample_sizes.items()
        ],
        "leaf long, draws long, size long",
    )
    subtrees = (
        index.rows.join(F.broadcast(sample_sizes_df), "leaf")
        .where("pmod(xxhash64(leaf, id), size) < draws")
        .groupBy("leaf")
        .applyInArrow(
            fit_subtree, "leaf long, centres array<double>, children array<long>"
        )
        .where(F.size("centres") > dim)
        .toArrow()
    )
    return {
        leaf: KMeansTree(centres.reshape(-1, dim), children)
        for leaf, centres, children in zip(
            *(column.to_numpy() for column in subtrees.columns)
        )
    }


def _calibrate(
    index: VectorIndex, sample: _ScaledVectors, k: int, target: float
) -> tuple[int, float]:
    """Return the fewest leaf probes that meet `target` recall on `sample`, and their recall."""
    tree, dim = index.tree, index.width
    unit_by_id = dict(zip(sample.ids.tolist(), sample.units))

    def exact_knn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = np.empty(0, _MATCH_DTYPE)
        for batch in batches:
            top_k = _merge_top_k(
                [top_k, *_find_matches(sample, _ScaledVectors.of(batch, dim), k)], k
            )
        yield _to_record_batch(top_k)

    def count_required_probes(truth: pa.Table) -> pa.Table:
        leaves = truth["leaf"].to_pylist()
        order = enumerate(
            tree.best_bins_first(unit_by_id[truth["query_id"][0].as_py()]), start=1
        )
        ranks = dict(
            islice(((leaf, n) for n, leaf in order if leaf in leaves), len(set(leaves)))
        )
        return pa.table({"visits": [ranks[leaf] for leaf in leaves]})

    required_probes = (
        index.rows.join(
            F.broadcast(
                _rank_top_k(index.rows.mapInArrow(exact_knn, _MATCH_SCHEMA), k)
            ),
            "id",
        )
        .select("query_id", "leaf")
        .repartition(get_shuffle_partitions(index.rows.sparkSession), "query_id")
        .groupBy("query_id")
        .applyInArrow(count_required_probes, "visits long")
        .toArrow()["visits"]
        .to_pylist()
    )
    if not required_probes:
        return 1, 1.0
    recall_by_probes = np.cumsum(np.bincount(required_probes)) / len(required_probes)
    num_probes = int(np.searchsorted(recall_by_probes, target))
    return num_probes, float(recall_by_probes[num_probes])


def _probe_leaves(
    index: VectorIndex, queries: DataFrame, k: int, num_probes: int, block_rows: int
) -> DataFrame:
    """Return each query's top `k` matches from every block containing one of its probed leaves."""
    tree = index.tree
    leaf_sizes = index.leaf_sizes
    dim = index.width
    blocks_by_leaf = _assign_leaves_to_blocks(leaf_sizes, block_rows)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, unit_vector in enumerate(_ScaledVectors.of(batch, dim).units):
                targets, num_candidates = defaultdict(list), 0
                for num_visited, leaf in enumerate(tree.best_bins_first(unit_vector)):
                    if num_visited >= num_probes and num_candidates > k:
                        break
                    num_candidates += leaf_sizes.get(leaf, 0)
                    for block in blocks_by_leaf.get(leaf, ()):
                        targets[block].append(leaf)
                probes = batch.take([row] * len(targets)).append_column(
                    "block", pa.array(targets)
                )
                yield probes.append_column("leaves", pa.array(targets.values()))

    def search_block(probes: pa.Table, rows: pa.Table) -> pa.Table:
        query_vecs = _ScaledVectors.of(probes, dim)
        row_vecs = _ScaledVectors.of(rows, dim)
        query_idx = pc.list_parent_indices(probes["leaves"].combine_chunks()).to_numpy()
        probe_leaves = pc.list_flatten(probes["leaves"]).to_numpy()
        row_leaves = rows["leaf"].to_numpy()
        matches = [np.empty(0, _MATCH_DTYPE)]
        for leaf in np.intersect1d(probe_leaves, row_leaves):
            matches += _find_matches(
                query_vecs.take(query_idx[probe_leaves == leaf]),
                row_vecs.take(row_leaves == leaf),
                k,
            )
        return pa.Table.from_batches([_to_record_batch(_merge_top_k(matches, k))])

    schema = "id long, vector array<double>, block long, leaves array<long>"
    # Set the partition count explicitly: file splits are sized by bytes, but traversal is CPU-heavy.
    partitioned = queries.repartition(
        get_shuffle_partitions(queries.sparkSession), "id"
    )
    probes = materialize(
        (partitioned if leaf_sizes else partitioned.limit(0)).mapInArrow(route, schema)
    )
    batch_counts = probes.groupBy("block").agg(
        F.ceil(F.count("*") / block_rows).alias("batches")
    )
    block_lookup = queries.sparkSession.createDataFrame(
        [(leaf, span.start, len(span)) for leaf, span in blocks_by_leaf.items()],
        "leaf long, first long, blocks long",
    )
    rows = (
        index.rows.join(F.broadcast(block_lookup), "leaf")
        .withColumn("block", F.expr("first + pmod(xxhash64(id), blocks)"))
        .join(batch_counts, "block")
        .selectExpr(
            "block",
            "explode(sequence(0L, batches - 1)) AS batch",
            "id",
            "vector",
            "leaf",
        )
    )
    probes = probes.join(batch_counts, "block").withColumn(
        "batch", F.pmod(F.xxhash64("id"), "batches")
    )
    cogrouped = probes.groupBy("block", "batch").cogroup(rows.groupBy("block", "batch"))
    return cogrouped.applyInArrow(search_block, _MATCH_SCHEMA)


def _assign_leaves_to_blocks(
    leaf_sizes: dict[int, int], block_rows: int
) -> dict[int, range]:
    """Pack small adjacent leaves into shared blocks and split large leaves across several."""
    blocks_by_leaf, end, capacity = {}, 0, 0
    for leaf, size in sorted(leaf_sizes.items()):
        num_blocks = math.ceil(size / block_rows)
        if size > capacity:
            end, capacity = end + num_blocks, block_rows
        blocks_by_leaf[leaf], capacity = range(end - num_blocks, end), capacity - size
    return blocks_by_leaf


def _find_matches(
    queries: _ScaledVectors, rows: _ScaledVectors, k: int
) -> Iterator[np.ndarray]:
    """Yield each query's top `k` rows, shortlisted by a matrix product and rescored exactly."""
    unit_vectors = rows.units
    kth = min(k, len(rows.ids))
    batch_size = max(SCORE_BATCH_SIZE // len(unit_vectors), 1)
    for start in range(0, len(queries.ids), batch_size):
        batch = queries.take(slice(start, start + batch_size))
        not_self = batch.ids[:, None] != rows.ids
        approx_scores = np.where(not_self, batch.units @ unit_vectors.T, -np.inf)
        threshold = (
            np.partition(approx_scores, -kth, axis=1)[:, [-kth]] - ROUNDING_MARGIN
        )
        pairs = np.argwhere((approx_scores >= threshold) & not_self)
        for chunk in np.array_split(
            pairs, len(pairs) * unit_vectors.shape[1] // SCORE_BATCH_SIZE + 1
        ):
            left = batch.take(chunk[:, 0])
            right = rows.take(chunk[:, 1])
            scores = (left.values * right.values).sum(axis=1) / (
                left.norms * right.norms
            )
            yield _merge_top_k(
                [np.rec.fromarrays([left.ids, right.ids, scores], dtype=_MATCH_DTYPE)],
                k,
            )


def _merge_top_k(chunks: Iterable[np.ndarray], k: int) -> np.ndarray:
    matches = np.concatenate(chunks)
    matches = matches[
        np.lexsort([matches["id"], -matches["score"], matches["query_id"]])
    ]
    rank = np.arange(len(matches)) - np.searchsorted(
        matches["query_id"], matches["query_id"]
    )
    return matches[rank < k]


def _to_record_batch(matches: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.array(matches[name]) for name in _MATCH_DTYPE.names}
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )
