"""Per-city random forests, stored as a table of trees that is never collected to the driver.

MLlib runs several Spark jobs per model and holds the model in one process. That suits neither
thousands of small forests nor a forest with hundreds of deep trees, so `growth` trains these.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from raincheck.functions.numeric import all_finite
from raincheck.models.forest import ForestParams
from raincheck.models.growth import grow_trees
from raincheck.operators.keys import broadcast_if_small
from raincheck.operators.series import get_max_rows_per_key
from raincheck.runtime.scratch import materialize
from raincheck.schemas import TREE_NODE, TableSpec
from raincheck.weather import PREDICTORS

PER_CITY_PARAMS = ForestParams(n_estimators=16, max_depth=7)

CITY_TREES = TableSpec(
    "city_trees",
    f"""artifact_uri STRING NOT NULL, city STRING NOT NULL, tree INT NOT NULL,
        nodes ARRAY<STRUCT<{TREE_NODE}, gain: DOUBLE>>""",
    key=("artifact_uri", "tree"),
)

# Number of (row, tree) pairs a task traverses per batch, which bounds its memory usage.
TRAVERSAL_BATCH_SIZE = 1 << 20

# Node fields needed for traversal: predictor index (-1 for a leaf), split threshold or leaf
# value, and child indices. Trees are shuffled and sorted as these arrays, at 17 bytes per node.
_PREDICTOR_INDEX_CASES = " ".join(
    f"WHEN '{name}' THEN {index}Y" for index, name in enumerate(PREDICTORS)
)
_TRAVERSAL_FIELDS = {
    "feature": f"transform(nodes.feature, f -> if(f IS NULL, -1Y, CASE f {_PREDICTOR_INDEX_CASES} ELSE -1Y END))",
    "number": f"transform(nodes, n -> if(n.feature IN {tuple(PREDICTORS)}, n.threshold, n.value))",
    "left_child": "nodes.left_child",
    "right_child": "nodes.right_child",
}


def predict_with_trees(
    df: DataFrame, trees: DataFrame, output: str = "y_pred"
) -> DataFrame:
    """Add the delay predicted by each row's city model; null if it or any predictor is missing.

    Large cities are salted into buckets, and their trees are replicated to each bucket.
    """
    max_rows = get_max_rows_per_key(df.sparkSession)
    columns = df.columns
    bucket_counts = df.groupBy("city").agg(
        F.ceil(F.count("*") / max_rows).alias("_shares")
    )
    bucket_counts = broadcast_if_small(bucket_counts)
    salted = df.join(bucket_counts.where("_shares > 1"), "city", "left").withColumn(
        "_share", F.zeroifnull(F.pmod(F.xxhash64(*columns), "_shares"))
    )
    replicated_trees = trees.join(bucket_counts, "city").select(
        F.col("city").alias("_city"),
        F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)).alias("_copy"),
        "tree",
        F.struct(
            *(F.expr(sql).alias(name) for name, sql in _TRAVERSAL_FIELDS.items())
        ).alias("nodes"),
    )

    def average_leaf_values(x: np.ndarray, forest: pa.StructArray) -> np.ndarray:
        fields = forest.flatten()
        feature, threshold_or_value, left, right = (
            field.values.fill_null(0).to_numpy() for field in fields
        )
        roots = fields[0].offsets.to_numpy()[:-1]
        means = []
        for batch in np.array_split(x, len(x) * len(roots) // TRAVERSAL_BATCH_SIZE + 1):
            node = np.tile(roots, (len(batch), 1))
            while (is_internal := feature[node] >= 0).any():
                go_right = (
                    np.take_along_axis(batch, feature[node], axis=1)
                    > threshold_or_value[node]
                )
                node = np.where(
                    is_internal,
                    roots + np.where(go_right, right[node], left[node]),
                    node,
                )
            means.append(threshold_or_value[node].mean(axis=1))
        return np.concatenate(means)

    def score_bucket(bucket: pa.Table, forest: pa.Table) -> pa.Table:
        delay_hours = pa.nulls(len(bucket), pa.float64())
        if len(bucket) and len(forest):
            x = np.column_stack([bucket[name].to_numpy() for name in PREDICTORS])
            nodes = forest.sort_by("tree")["nodes"].combine_chunks()
            delay_hours = pa.array(np.expm1(average_leaf_values(x, nodes)))
        return bucket.select(columns).append_column(output, delay_hours)

    scored = (
        salted.groupBy("city", "_share")
        .cogroup(replicated_trees.groupBy("_city", "_copy"))
        .applyInArrow(score_bucket, StructType([*df.schema]).add(output, "double"))
    )
    return scored.withColumn(output, F.when(all_finite(PREDICTORS), F.col(output)))


def importances_by(trees: DataFrame, *group_cols: str) -> DataFrame:
    """Compute an `importances` map per group: each predictor's share of squared error reduction."""
    names = F.lit(list(PREDICTORS))
    gains = F.map_from_entries(F.collect_list("entry"))
    importances = F.transform(
        names, lambda name: F.zeroifnull(F.col("gains")[name] / F.col("total"))
    )
    return (
        trees.select(*group_cols, F.inline("nodes"))
        .groupBy(*group_cols, "feature")
        .agg(F.sum("gain").alias("gain"))
        .withColumn(
            "entry", F.when(F.col("feature").isNotNull(), F.struct("feature", "gain"))
        )
        .groupBy(*group_cols)
        .agg(gains.alias("gains"), F.sum("gain").alias("total"))
        .select(*group_cols, F.map_from_arrays(names, importances).alias("importances"))
    )


@dataclass(frozen=True)
class CityForests:
    """The forests of one or more cities, as rows of `city`, `tree` and `nodes`."""

    trees: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, params: ForestParams) -> CityForests:
        """Train a forest for each city in `df`."""
        return cls(materialize(grow_trees(df, params)))

    @staticmethod
    def applied(params: ForestParams) -> ForestParams:
        """Return the effective hyperparameters; this estimator supports all of them."""
        return params

    def predict(self, df: DataFrame, output: str = "y_pred") -> DataFrame:
        return predict_with_trees(df, self.trees, output)

    @cached_property
    def importances(self) -> dict[str, float]:
        """Each predictor's share of the reduction in squared error, averaged over all trees."""
        return importances_by(self.trees).first().importances
