"""Queries that build training sets and train models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.functions.clock import wall_clock
from raincheck.jobs import training
from raincheck.jobs.city_training import retrain_due_cities, train_per_city
from raincheck.jobs.retraining import retrain_weekly
from raincheck.jobs.tuning import tune
from raincheck.models.forecast import recursive_forecast
from raincheck.models.forest import POOLED_PARAMS
from raincheck.models.registry import ALL_CITIES, filter_for_model
from raincheck.plans import training_set
from raincheck.plans.saved_models import VERIFIED
from raincheck.queries.inputs import create_scratch_registry, read_stored_features
from raincheck.runtime.scratch import scratch_folder
from raincheck.schemas import FEATURES
from raincheck.sources.dataset import read_validated_table
from raincheck.sources.training_json import read_training_json, write_training_json

_SIZE_COLUMNS = ("train_rows", "test_rows")
_SPAN_COLUMNS = ("data_timestamp_min", "data_timestamp_max")
_RMSE_COLUMNS = ("baseline_rmse", "rmse")


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predictors and log-transformed label of every complete feature row."""
    features_df = read_validated_table(spark, folder, FEATURES)
    training.count_incomplete(features_df)
    return training_set.build_design_matrix(features_df)


def time_ordered_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each city's complete rows chronologically into training and test sets."""
    split_df = training_set.split_by_time(read_stored_features(spark, folder))
    return split_df.select(*FEATURES.key, "row_no", "city_rows", "split", "train_until")


def export_training_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export the training and test sets as JSON records, then read the files back."""
    export_path = scratch_folder(spark, "training-json")
    write_training_json(
        training_set.split_by_time(read_stored_features(spark, folder)), export_path
    )
    return read_training_json(spark, export_path)


def baseline_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Record and return each city's errors for two naive forecasts."""
    return training.record_baselines(
        read_stored_features(spark, folder), create_scratch_registry(spark)
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift between the training rows and the latest rows, per city and feature."""
    return training_set.drift(read_stored_features(spark, folder))


def train_and_register_model(
    spark: SparkSession, folder: str, city: str = "Velmoru"
) -> DataFrame:
    """Train and register one city's full-size model; return test predictions and run results."""
    registry = create_scratch_registry(spark, folder)
    data = training.prepare(filter_for_model(read_stored_features(spark, folder), city))
    run = training.train_and_register(data, city, registry)
    return run.predictions.drop("city").withColumns(
        {
            "train_rows": F.lit(run.summary.train_rows).cast("long"),
            "data_timestamp_min": wall_clock(run.summary.data_timestamp_min),
            "data_timestamp_max": wall_clock(run.summary.data_timestamp_max),
            "rmse": F.lit(run.rmse),
            "passed": F.lit(run.passed),
            "version": F.lit(registry.version_of(city, run.run_id)).cast("int"),
        }
    )


def train_pooled_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train one model on all cities and return its predictions for their test rows."""
    data = training.prepare(read_stored_features(spark, folder))
    run = training.train_and_register(
        data, ALL_CITIES, create_scratch_registry(spark), POOLED_PARAMS
    )
    return run.predictions.withColumn("rmse", F.lit(run.rmse))


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the pooled model's predictors by feature importance."""
    registry = create_scratch_registry(spark)
    data = training.prepare(read_stored_features(spark, folder))
    training.train_and_register(data, ALL_CITIES, registry, POOLED_PARAMS)
    entries = F.transform(
        F.map_entries("importances"),
        lambda entry: F.struct((-entry["value"]).alias("order"), entry.alias("entry")),
    )
    ranked_df = registry.log.read().select(F.posexplode(F.sort_array(entries)))
    return ranked_df.selectExpr(
        "col.entry.key AS feature", "col.entry.value AS importance", "pos + 1 AS place"
    )


def train_city_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model for every city, apply the quality gate, and return the runs."""
    data = training.prepare(read_stored_features(spark, folder))
    runs_df = train_per_city(data, create_scratch_registry(spark))
    return runs_df.select(
        "city", *_SIZE_COLUMNS, *_SPAN_COLUMNS, *_RMSE_COLUMNS, "passed"
    )


def retrain_and_deploy(spark: SparkSession, folder: str) -> DataFrame:
    """Train and deploy full-size models for cities with a missing or outdated production model.

    Returns each city's outcome: `deployed`, `failed_gate`, or `no_data` (no training rows).
    """
    runs_df = retrain_due_cities(
        read_stored_features(spark, folder), create_scratch_registry(spark, folder)
    )
    status = F.when(F.col("artifact_status") == VERIFIED, VERIFIED).alias(
        "artifact_status"
    )
    return runs_df.select(
        *(
            "city",
            *_SIZE_COLUMNS,
            "data_timestamp_max",
            *_RMSE_COLUMNS,
            "outcome",
            "validation_passed",
            status,
        ),
        *("version", "archived_version", "prod_version", "model_uri"),
    )


def continuous_training(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain at the end of every week of historical data and return the version history."""
    history_df = retrain_weekly(
        read_stored_features(spark, folder), create_scratch_registry(spark)
    )
    return history_df.select(
        "cutoff",
        *_SIZE_COLUMNS,
        "data_timestamp_max",
        *_RMSE_COLUMNS,
        "passed",
        "version",
        "alias",
    )


def tune_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Tune forest hyperparameters and return each trial's validation error, flagging the best."""
    trials_df = tune(
        training.prepare(read_stored_features(spark, folder)),
        create_scratch_registry(spark),
    )
    return trials_df.select(
        "params.max_depth",
        F.col("params.max_features").alias("predictors_per_split"),
        F.col("train_rows").cast("long").alias("fit_rows"),
        F.col("test_rows").cast("long").alias("validation_rows"),
        *_RMSE_COLUMNS,
        "best",
    )


def recursive_delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each city's delay for six hours past its training set, using forecasts as lags."""
    data = training.prepare(read_stored_features(spark, folder))
    return recursive_forecast(data.split, training.fit(data, POOLED_PARAMS))
