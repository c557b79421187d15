"""Verify that a training run's model artifact is a loadable random forest regressor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.functions.numeric import is_finite
from raincheck.operators.keys import last_per_key
from raincheck.plans import lifecycle
from raincheck.weather import PREDICTORS

MODEL_TYPE = "random_forest_regressor"
VERIFIED, CORRUPT = "verified", "corrupt"


def is_sound_tree(nodes: Column) -> Column:
    """Return true if a tree is non-empty and every path from any node ends in a finite leaf."""

    def is_valid_node(node: Column, index: Column) -> Column:
        left_in_range, right_in_range = (
            node[child].between(index + 1, F.size(nodes) - 1)
            for child in ("left_child", "right_child")
        )
        is_valid_split = (
            node["feature"].isin(*PREDICTORS)
            & is_finite(node["threshold"])
            & left_in_range
            & right_in_range
        )
        return F.when(node["feature"].isNull(), is_finite(node["value"])).otherwise(
            is_valid_split
        )

    node_validity = F.transform(nodes, is_valid_node)
    return (
        (F.size(nodes) > 0) & F.forall(node_validity, lambda is_valid: is_valid)
    ).eqNullSafe(True)


def _upload_status() -> Column:
    is_valid_forest = (F.size("trees") > 0) & F.forall("trees", is_sound_tree)
    return (
        F.when(~F.col("model_type").eqNullSafe(MODEL_TYPE), "wrong_type")
        .when(is_valid_forest, VERIFIED)
        .otherwise(CORRUPT)
    )


def artifact_status(upload_status: Column) -> Column:
    """Derive a run's artifact status from `upload_status`, where null means a missing model."""
    is_skipped = ~lifecycle.validation_passed()
    return F.when(is_skipped, "skipped").otherwise(
        F.coalesce(upload_status, F.lit("missing"))
    )


def verify_runs(event_log: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Return each logged run with its latest upload's status and, if verified, the model size.

    Uploads are validated in the scan stage, so trees are never shuffled.
    """
    uploads = saved_models.select(
        "artifact_uri",
        "model_id",
        _upload_status().alias("found"),
        F.size("trees").alias("tree_count"),
        F.expr("aggregate(trees, 0L, (count, tree) -> count + size(tree))").alias(
            "node_count"
        ),
    )
    runs = (
        event_log.where(F.col("event_type") == lifecycle.RUN)
        .select("event_id", "city", "run_id", "rmse", "artifact_uri")
        .join(
            last_per_key(uploads, ["artifact_uri"], "model_id"), "artifact_uri", "left"
        )
        .withColumn("artifact_status", artifact_status(F.col("found")))
        .withColumn("model_uri", lifecycle.run_model_uri())
    )
    is_verified = F.col("artifact_status") == VERIFIED
    return runs.select(
        "event_id",
        "city",
        "run_id",
        lifecycle.validation_passed().cast("int").alias("validation_passed"),
        "artifact_status",
        *(
            F.when(is_verified, F.col(c)).alias(c)
            for c in ("tree_count", "node_count", "model_uri")
        ),
    )


def get_verified_trees(city_models: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Return a row per `city` and `tree` from each artifact's latest upload, if it is verified."""
    latest_uploads = saved_models.groupBy("artifact_uri").agg(
        F.max("model_id").alias("model_id")
    )
    city_model_ids = city_models.join(latest_uploads, "artifact_uri").select(
        "city", "model_id"
    )
    uploads = saved_models.where(_upload_status() == VERIFIED).join(
        city_model_ids, "model_id"
    )
    return uploads.select("city", F.posexplode("trees").alias("tree", "nodes"))
