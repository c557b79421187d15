"""Train per-city models, either for all cities or for those with a missing or stale model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.functions.numeric import rmse
from raincheck.jobs.promotion import DEPLOYMENTS, MODEL_STAGES, publish
from raincheck.jobs.training import TrainingData, content_hash, derive_run_id
from raincheck.models.city_forests import (
    PER_CITY_PARAMS,
    predict_with_trees,
    importances_by,
)
from raincheck.models.forest import ForestParams
from raincheck.models.growth import grow_trees
from raincheck.models.registry import Registry, params_column
from raincheck.operators.keys import broadcast_if_small, semi_join_batch
from raincheck.plans.lifecycle import PROD, passes_gate, check_retraining_due
from raincheck.plans.saved_models import CORRUPT, VERIFIED, is_sound_tree
from raincheck.plans.training_set import (
    TEST,
    TRAIN,
    summarize_by_city,
    in_split,
    split_by_time,
)
from raincheck.runtime.scratch import materialize
from raincheck.schemas import FEATURES
from raincheck.weather import LABEL, PREDICTORS


def train_per_city(
    data: TrainingData,
    registry: Registry,
    params: ForestParams = PER_CITY_PARAMS,
    promote: bool = False,
) -> DataFrame:
    """Train, validate and record a model for each city with training data, and return the runs.

    Each forest is saved as a separate artifact, then reloaded for verification and evaluation. If
    a city fails either check, the failure is recorded without affecting the other cities.
    """
    batch_id = derive_run_id("cities", params, data.fingerprint)
    if not registry.has_recorded(batch_id):
        cities = data.train.select("city").distinct()
        runs = _train(cities, data.split, params, registry, batch_id)
        registry.record_runs(runs, batch_id, promote)
    publish(registry)
    return _recorded_runs(registry, batch_id).withColumn("passed", passes_gate())


def retrain_due_cities(
    features: DataFrame, registry: Registry, params: ForestParams = ForestParams()
) -> DataFrame:
    """Retrain city models that are due according to the registry log, and deploy those that pass.

    Returns each due city's run with its `outcome` and its deployed, archived and current
    production versions. All runs are recorded and promoted in a single write, keyed by a batch
    ID derived from the features, so retries are idempotent and return the same report.
    """
    features = FEATURES.conform(features)
    batch_id = derive_run_id(
        "due cities", params, *features.agg(content_hash()).first()
    )
    if not registry.has_recorded(batch_id):
        due_cities = materialize(
            check_retraining_due(registry.log.read(), features)
            .where("due")
            .select("city")
        )
        split = materialize(
            split_by_time(semi_join_batch(features, due_cities, ["city"]))
        )
        registry.record_runs(
            _train(due_cities, split, params, registry, batch_id),
            batch_id,
            promote=True,
        )
    publish(registry)

    deployments = (
        registry.table(DEPLOYMENTS)
        .read()
        .select("run_id", "version", "archived_version")
    )
    prod_models = registry.table(MODEL_STAGES).read().where(F.col("alias") == PROD)
    outcome = (
        F.when(F.col("train_rows") == 0, "no_data")
        .when(F.col("version").isNotNull(), "deployed")
        .otherwise("failed_gate")
    )
    return (
        _recorded_runs(registry, batch_id)
        .join(deployments, "run_id", "left")
        .join(
            prod_models.select("city", F.col("version").alias("prod_version")),
            "city",
            "left",
        )
        .withColumn("outcome", outcome)
    )


def _run_id(batch_id: str) -> Column:
    return F.md5(F.concat(F.lit(batch_id), "city"))


def _recorded_runs(registry: Registry, batch_id: str) -> DataFrame:
    return registry.log.read().where(F.col("run_id") == _run_id(batch_id))


def _train(
    cities: DataFrame,
    split: DataFrame,
    params: ForestParams,
    registry: Registry,
    batch_id: str,
) -> DataFrame:
    """Train and save the forests, returning one run record per city, including untrained ones."""
    uri = F.concat(F.lit(f"{registry.new_artifact_uri(batch_id)}/"), _run_id(batch_id))
    trees = grow_trees(split.where(in_split(TRAIN)), params)
    saved_trees = registry.city_trees.append(trees.withColumn("artifact_uri", uri))

    all_trees_valid = F.count_if(is_sound_tree(F.col("nodes"))) == params.n_estimators
    status_df = saved_trees.groupBy("city").agg(
        F.when(all_trees_valid, VERIFIED).otherwise(CORRUPT).alias("found")
    )
    status_df = broadcast_if_small(status_df)
    is_verified = F.col("found") == VERIFIED
    test_df = split.where(in_split(TEST)).select(
        "city", "timestamp", *PREDICTORS, LABEL
    )
    predictions = predict_with_trees(
        test_df, saved_trees.join(status_df.where(is_verified), "city", "left_semi")
    )
    rmse_df = predictions.groupBy("city").agg(
        rmse(F.col("y_pred"), F.col(LABEL)).alias("rmse")
    )

    runs = cities
    for details_df in (
        summarize_by_city(split),
        status_df,
        rmse_df,
        importances_by(saved_trees, "city"),
    ):
        runs = runs.join(details_df, "city", "left")
    return runs.fillna({"train_rows": 0, "test_rows": 0}).withColumns(
        {
            "run_id": _run_id(batch_id),
            "params": params_column(params),
            "artifact_status": F.col("found"),
            "artifact_uri": F.when(passes_gate() & is_verified, uri),
        }
    )
