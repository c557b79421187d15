"""Queries for parsing and serving scoring requests, and for batch scoring the feature table."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.functions.numeric import is_finite
from raincheck.jobs import scoring, training
from raincheck.jobs.city_training import train_per_city
from raincheck.models.forest import POOLED_PARAMS
from raincheck.models.registry import ALL_CITIES, Registry
from raincheck.plans import requests
from raincheck.queries.inputs import (
    create_scratch_registry,
    read_stored_features,
    tracking_log,
)
from raincheck.runtime.scratch import scratch_folder
from raincheck.schemas import SAVED_MODELS, SCORING_REQUESTS, TableSpec
from raincheck.sources.dataset import read_table
from raincheck.sources.table import Table
from raincheck.weather import LABEL

PREDICTIONS = TableSpec(
    "predictions",
    """timestamp TIMESTAMP_NTZ NOT NULL, city STRING NOT NULL, y_true DOUBLE, y_pred DOUBLE,
       version INT""",
    key=("timestamp", "city"),
)

_RESPONSE_COLUMNS = ("request_id", "city", "time", "y_true", "y_pred")


def create_serving_registry(spark: SparkSession, folder: str) -> Registry:
    """Create a registry with a production model trained on all complete feature rows."""
    registry = create_scratch_registry(spark)
    training_data = training.prepare(
        read_stored_features(spark, folder), test_share=Fraction(0)
    )
    training.train_and_register(
        training_data, ALL_CITIES, registry, POOLED_PARAMS, promote=True
    )
    return registry


def _read_parsed_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.parse_requests(read_table(spark, folder, SCORING_REQUESTS))


def parse_scoring_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scorable rows of all accepted requests as typed features."""
    return requests.get_scorable_rows(
        requests.explode_request_rows(_read_parsed_requests(spark, folder))
    )


def scoring_request_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected requests and return each with its rejection reason."""
    quarantine = Table(
        spark, scratch_folder(spark, "scoring"), scoring.REFUSED_REQUESTS
    )
    rejected_df = requests.refused_requests(
        requests.validate_requests(_read_parsed_requests(spark, folder))
    )
    return quarantine.insert_missing(rejected_df).drop("content_type", "body")


def format_scoring_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return responses using the persistence (lag-1) baseline, which needs no model."""
    scored_df = parse_scoring_requests(spark, folder).withColumn(
        "y_pred", F.col(f"{LABEL}_lag1")
    )
    responses = scoring.write_responses(scored_df, scratch_folder(spark, "responses"))
    response_json = requests.response_json().alias("response")
    return responses.select("request_id", "time", "y_pred", "y_true", response_json)


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score the captured requests with the production model."""
    raw_requests = read_table(spark, folder, SCORING_REQUESTS)
    output_folder = scratch_folder(spark, "scoring")
    responses = scoring.answer_requests(
        raw_requests, create_serving_registry(spark, folder), output_folder
    )
    return responses.select(*_RESPONSE_COLUMNS)


def serving_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the production model's prediction error on captured requests per city and date."""
    scorable_df = parse_scoring_requests(spark, folder)
    return requests.compute_serving_errors(
        scoring.score_with_alias(scorable_df, create_serving_registry(spark, folder))
    )


def _with_y_true(features: DataFrame) -> DataFrame:
    return features.withColumn("y_true", F.when(is_finite(F.col(LABEL)), F.col(LABEL)))


def score_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Score every feature row with a model loaded by alias and compare with the in-memory model."""
    features = read_stored_features(spark, folder)
    registry = create_scratch_registry(spark)
    training_data = training.prepare(features)
    run = training.train_and_register(
        training_data, ALL_CITIES, registry, POOLED_PARAMS, promote=True
    )
    alias_scored_df = scoring.score_with_alias(_with_y_true(features), registry)
    scored_df = run.forest.predict(alias_scored_df, "unsaved")
    reloaded_pred = F.col("y_pred")
    in_memory_pred = F.col("unsaved")
    predictions_match = F.coalesce(
        F.abs(reloaded_pred - in_memory_pred) <= training.RELOAD_TOLERANCE,
        reloaded_pred.eqNullSafe(in_memory_pred),
    )
    table = registry.table(PREDICTIONS.with_columns("same_as_trained BOOLEAN"))
    return table.append(scored_df.withColumn("same_as_trained", predictions_match))


def _create_city_registry(spark: SparkSession, folder: str) -> Registry:
    """Create a registry with a production model for each city that passes the validation gate."""
    registry = create_scratch_registry(spark)
    train_per_city(
        training.prepare(read_stored_features(spark, folder)), registry, promote=True
    )
    return registry


def score_city_models(spark: SparkSession, folder: str) -> DataFrame:
    """Score every feature row with its city's model; `y_pred` is null if the city has no model."""
    registry = _create_city_registry(spark, folder)
    scored_df = scoring.score_by_city(
        _with_y_true(read_stored_features(spark, folder)), registry
    )
    return registry.table(PREDICTIONS).append(scored_df)


def score_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Score every feature row with its city's saved production model, per the tracking log."""
    features = read_stored_features(spark, folder)
    saved_models = read_table(spark, folder, SAVED_MODELS)
    scored_df = scoring.score_with_uploaded_models(
        _with_y_true(features), tracking_log(spark, folder), saved_models
    )
    return create_scratch_registry(spark).table(PREDICTIONS).append(scored_df)


def score_requests_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request with the requested city's model, if one exists."""
    raw_requests = read_table(spark, folder, SCORING_REQUESTS)
    output_folder = scratch_folder(spark, "scoring")
    responses = scoring.answer_requests_by_city(
        raw_requests, _create_city_registry(spark, folder), output_folder
    )
    return responses.select(*_RESPONSE_COLUMNS)
