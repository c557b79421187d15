"""Distributed training of one random regression forest per city.

A city with at most `get_max_rows_per_key` rows is shuffled once, to tasks that each train a shard
of its trees. Larger cities are never collected in one task: their trees are built level by level in
Spark SQL. Each level aggregates the bootstrap samples by (city, tree, node, predictor, bin), finds
each node's best split with a running sum over its few bins, and routes the samples to the child
nodes with a join. Both strategies produce identical trees.

All randomness comes from seeded hashes, and labels are summed as integers, so the forests depend
only on the data and parameters, regardless of data volume, partitioning or cluster configuration.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from raincheck.models.forest import ForestParams
from raincheck.models.tree_arrays import (
    BIN_BITS,
    BINS,
    POISSON_CDF,
    LABEL_SCALE,
    MIN_GAIN,
    QUANTILES,
    grow_tree_subset,
    min_split_rows,
    predictor_subsets,
)
from raincheck.operators.series import get_max_rows_per_key, whole
from raincheck.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    materialized,
)
from raincheck.runtime.session import get_shuffle_partitions
from raincheck.schemas import TREE_NODE
from raincheck.weather import LABEL, PREDICTORS

# Approximate maximum number of (row, tree) pairs per tree shard, which bounds its node count.
SAMPLES_PER_SHARE = 1 << 21
SAMPLES_PER_TASK = 1 << 22

# Each sample's predictors are bit-packed as 6-bit bin indices, ten per long.
_BINS_PER_WORD = 10
_WORDS = [f"bins{n}" for n in range(math.ceil(len(PREDICTORS) / _BINS_PER_WORD))]
_BIN = f"""int(shiftright(array({", ".join(_WORDS)})[predictor div {_BINS_PER_WORD}],
                          predictor % {_BINS_PER_WORD} * {BIN_BITS}) & {BINS - 1})"""

_NODE = ["city", "tree", "node"]
_TREES = f"city STRING, tree INT, nodes ARRAY<STRUCT<{TREE_NODE}, gain: DOUBLE>>"


def grow_trees(rows: DataFrame, params: ForestParams) -> DataFrame:
    """Train the forests and return one row per `city` and `tree`, with its `nodes`.

    `rows` must be file-backed and have no missing values. Each node has a `feature` (null only for
    leaves), `threshold`, `left_child`, `right_child`, `value` and `gain`, which is its fraction of
    the tree's total reduction in squared error.
    """
    rows = rows.where(F.col("city").isNotNull()).select(
        "city", "timestamp", *PREDICTORS, LABEL
    )
    row_count = F.count("*")
    max_rows = get_max_rows_per_key(rows.sparkSession)
    num_shards = F.ceil(row_count * params.n_estimators / SAMPLES_PER_SHARE)
    city_stats = rows.groupBy("city").agg(
        num_shards.alias("shares"), (row_count > max_rows).alias("heavy")
    )
    large_cities, metrics = materialize_with_metrics(
        city_stats.where("heavy OR shares > 1"), heavy=F.count_if("heavy")
    )
    train_df = rows.join(large_cities, "city", "left")
    tasks = math.ceil(rows.count() * params.n_estimators / SAMPLES_PER_TASK)
    trees = _grow_in_tasks(train_df.where("heavy IS NOT TRUE"), params, tasks)
    return (
        trees.union(_grow_by_level(train_df.where("heavy"), params))
        if metrics["heavy"]
        else trees
    )


def _grow_in_tasks(rows: DataFrame, params: ForestParams, tasks: int) -> DataFrame:
    """Train each city's trees in `shares` shards (one if null), replicating its rows to each."""
    schema = StructType.fromDDL(_TREES)
    subsets = np.array(predictor_subsets(params))
    arrow_schema = to_arrow_schema(schema)

    def train_shard(key: tuple, table: pa.Table) -> pa.Table:
        city, shard_id, num_shards = (scalar.as_py() for scalar in key)
        tree_ids = np.arange(shard_id, params.n_estimators, num_shards, dtype=np.int32)
        batches = [
            pa.record_batch(
                [pa.repeat(city, len(ids)), ids, nodes], schema=arrow_schema
            )
            for ids, nodes in grow_tree_subset(table, tree_ids, subsets, params)
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    num_shards = F.least(F.coalesce("shares", F.lit(1)), F.lit(params.n_estimators))
    return (
        rows.select(
            "city",
            "timestamp",
            *PREDICTORS,
            _encode_label(),
            num_shards.alias("shares"),
        )
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .repartition(
            max(tasks, rows.sparkSession.sparkContext.defaultParallelism),
            "city",
            "share",
        )
        .groupBy("city", "share", "shares")
        .applyInArrow(train_shard, schema)
    )


def _grow_by_level(rows: DataFrame, params: ForestParams) -> DataFrame:
    edges = materialize(bin_edges(rows, params))
    samples = bootstrap_samples(rows, edges, params)
    levels = []
    find_best_splits = _make_split_finder(params)
    open_count = F.expr("count_if(left_open OR right_open)")
    with ExitStack() as cleanup_stack:
        while True:
            level, metrics = materialize_with_metrics(
                find_best_splits(samples), open=open_count
            )
            levels.append(level)
            if len(levels) >= params.max_depth or not metrics["open"]:
                return _assemble_trees(reduce(DataFrame.union, levels), edges)
            # Release this level's samples as soon as the next level's are materialized.
            with cleanup_stack.pop_all():
                samples = cleanup_stack.enter_context(
                    materialized(_route_to_children(samples, level))
                )


def bin_edges(rows: DataFrame, params: ForestParams) -> DataFrame:
    """Compute each city's bin `edges` from all rows, and sample `drawn` timestamps to seed trees.

    A predictor with at most `BINS` distinct values gets one bin per value. Otherwise it is split at
    its quantiles, and any remaining edges go in the widest gaps to isolate rare outlier ranges.
    Each task reduces its rows to value counts and sampled rows before the shuffle.
    """
    sample_window = Window.partitionBy("city").orderBy(
        _seeded_hash(params, "timestamp"), "timestamp"
    )
    sampled_timestamps = (
        rows.withColumn("place", F.row_number().over(sample_window))
        .where(F.col("place") < BINS)
        .groupBy("city")
        .agg(F.sort_array(F.collect_list("timestamp")).alias("drawn"))
    )

    values = F.array(*(F.col(name).cast("double") for name in PREDICTORS))
    value_window = Window.partitionBy("city", "predictor").orderBy("value")
    window_cols = {
        "above": F.lead("value").over(value_window),
        "so_far": F.sum("count").over(value_window),
        "total": F.sum("count").over(whole(value_window)),
    }
    # The maximum ends the last quantile but produces no edge, so a constant predictor has no edges.
    ends_quantile = F.expr(f"so_far * {QUANTILES} % total < count * {QUANTILES}")
    priority_window = value_window.orderBy(
        ends_quantile.desc(), F.expr("above - value").desc(), "value"
    )
    return (
        rows.select("city", F.posexplode(values).alias("predictor", "value"))
        .groupBy("city", "predictor", "value")
        .count()
        .withColumns(window_cols)
        .withColumn("place", F.row_number().over(priority_window))
        .where(F.col("place") <= BINS)
        .groupBy("city", "predictor")
        .agg(
            F.sort_array(F.collect_list(F.expr("value / 2 + above / 2"))).alias("edges")
        )
        .groupBy("city")
        .agg(
            F.sort_array(F.collect_list(F.struct("predictor", "edges")))["edges"].alias(
                "edges"
            )
        )
        .join(sampled_timestamps, "city")
    )


def bootstrap_samples(
    rows: DataFrame, edges: DataFrame, params: ForestParams
) -> DataFrame:
    """Return the binned samples at each tree's root, with their bootstrap counts as `weight`."""

    def encode_bin(index: int) -> Column:
        lower_edges = F.filter(
            F.col("edges")[index], lambda edge: edge < F.col(PREDICTORS[index])
        )
        return F.shiftleft(
            F.size(lower_edges).cast("long"), index % _BINS_PER_WORD * BIN_BITS
        )

    indices = range(len(PREDICTORS))
    packed_bins = (
        sum(map(encode_bin, indices[n * _BINS_PER_WORD :][:_BINS_PER_WORD])).alias(word)
        for n, word in enumerate(_WORDS)
    )
    binned_df = rows.join(edges, "city").select(
        "city",
        "timestamp",
        _encode_label(),
        *packed_bins,
        F.array_position("drawn", F.col("timestamp")).alias("turn"),
        F.size("drawn").alias("turns"),
    )
    uniform = _seeded_hash(params, "tree", "timestamp") / 2.0**64 + 0.5
    draw_count = sum((uniform > cum_prob).cast("int") for cum_prob in POISSON_CDF)
    # Force one `drawn` row into each tree, round-robin, so that no tree is empty.
    min_weight = F.expr("int(tree % turns + 1 = turn)")
    return (
        binned_df.repartition(
            get_shuffle_partitions(rows.sparkSession), "city", "timestamp"
        )
        .withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(params.n_estimators - 1)))
        )
        .withColumns(
            {
                "node": F.lit(1).cast("long"),
                "weight": F.greatest(draw_count, min_weight),
            }
        )
        .where(F.col("weight") > 0)
        .select(*_NODE, "weight", "label", *_WORDS, "timestamp")
    )


def _encode_label() -> Column:
    return F.round(F.log1p(LABEL) * LABEL_SCALE).cast("long").alias("label")


def _seeded_hash(params: ForestParams, *columns: str) -> Column:
    return F.xxhash64(F.lit(params.random_state), *columns)


def _make_split_finder(params: ForestParams) -> Callable[[DataFrame], DataFrame]:
    """Build a function that maps a level's samples to each node's value and best split, if any."""
    subsets = predictor_subsets(params)
    subset_size = len(subsets[0])
    flat_subsets = F.split(F.lit(" ".join(map(str, chain(*subsets)))), " ").cast(
        "array<int>"
    )
    subset_idx = F.pmod(_seeded_hash(params, "tree", "node"), F.lit(len(subsets))).cast(
        "int"
    )
    predictor = F.explode(
        F.slice(flat_subsets, subset_idx * subset_size + 1, subset_size)
    )
    agg_exprs = (
        "count(*) AS rows",
        "sum(weight) AS weight",
        "sum(weight * label) AS total",
    )

    # Sorting by a numeric hash first is much faster than by city name, which most rows share.
    bin_window = Window.partitionBy("hash", *_NODE, "predictor").orderBy("bin")
    running_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_cols = {"next_bin": F.lead("bin").over(bin_window)}
    for name in ("rows", "weight", "total"):
        window_cols[f"left_{name}"] = F.sum(name).over(running_window)
        window_cols[f"right_{name}"] = F.sum(name).over(whole(bin_window)) - F.sum(
            name
        ).over(running_window)

    def weighted_mean(total_expr: str, weight_expr: str) -> Column:
        return F.expr(f"try_divide({total_expr}, {weight_expr}) / {LABEL_SCALE}")

    left = weighted_mean("left_total", "left_weight")
    right = weighted_mean("right_total", "right_weight")
    gain = (
        F.expr("left_weight / (left_weight + right_weight) * right_weight")
        * (left - right) ** 2
    )
    min_split = min_split_rows(params)
    is_valid_split = (
        F.lit(params.max_depth > 0)
        & (F.expr("left_rows + right_rows") >= min_split)
        & (F.least("left_rows", "right_rows") >= params.min_samples_leaf)
        & (gain > MIN_GAIN)
    )
    split = F.struct(
        gain.alias("gain"),
        "predictor",
        F.expr("int((bin + next_bin - 1) div 2) AS last_left_bin"),
        left.alias("left_value"),
        right.alias("right_value"),
        (F.col("left_rows") >= min_split).alias("left_open"),
        (F.col("right_rows") >= min_split).alias("right_open"),
    )
    node_value = weighted_mean("left_total + right_total", "left_weight + right_weight")
    return lambda samples: (
        samples.withColumn("predictor", predictor)
        .groupBy(*_NODE, "predictor", F.expr(_BIN).alias("bin"))
        .agg(*map(F.expr, agg_exprs))
        .repartition(*_NODE)
        .withColumn("hash", F.xxhash64(*_NODE))
        .withColumns(window_cols)
        .groupBy("hash", *_NODE)
        .agg(
            F.max(node_value).alias("value"),
            F.max(F.when(is_valid_split, split)).alias("split"),
        )
        .select(*_NODE, "value", "split.*")
    )


def _route_to_children(samples: DataFrame, level: DataFrame) -> DataFrame:
    """Route samples to child nodes 2n and 2n + 1, keeping only children large enough to split."""
    splits = level.where("left_open OR right_open")
    goes_right = F.expr(f"{_BIN} > last_left_bin")
    return (
        samples.join(splits, _NODE)
        .where(F.when(goes_right, F.col("right_open")).otherwise(F.col("left_open")))
        .withColumn("node", 2 * F.col("node") + goes_right.cast("int"))
        .select(*_NODE, "weight", "label", *_WORDS)
    )


def _assemble_trees(levels: DataFrame, edges: DataFrame) -> DataFrame:
    """Collect each tree's nodes in breadth-first order. Tree depth bounds the group size."""
    leaves = levels.where(F.col("gain").isNotNull()).selectExpr(
        "city",
        "tree",
        "stack(2, 2 * node, left_value, 2 * node + 1, right_value) AS (node, value)",
    )
    visited_nodes = levels.join(edges, "city").selectExpr(
        *_NODE,
        "value",
        "gain",
        "predictor",
        "edges[predictor][last_left_bin] AS threshold",
    )
    nodes = (
        visited_nodes.unionByName(leaves, allowMissingColumns=True)
        .repartition("city", "tree")
        .groupBy(*_NODE)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("value", "gain", "predictor", "threshold")
            )
        )
    )
    tree_window = Window.partitionBy("city", "tree").orderBy("node")
    right_child = F.when(
        F.col("gain").isNotNull(), 2 * F.count("gain").over(tree_window)
    ).cast("int")
    node_struct = F.struct(
        F.get(F.lit(list(PREDICTORS)), "predictor").alias("feature"),
        "threshold",
        (right_child - 1).alias("left_child"),
        right_child.alias("right_child"),
        "value",
        (F.col("gain") / F.sum("gain").over(whole(tree_window))).alias("gain"),
    )
    return (
        nodes.withColumn("content", node_struct)
        .groupBy("city", "tree")
        .agg(
            F.sort_array(F.collect_list(F.struct("node", "content")))["content"].alias(
                "nodes"
            )
        )
    )
