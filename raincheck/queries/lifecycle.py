"""Queries that derive model registry state from the tracking log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raincheck.jobs import promotion
from raincheck.jobs.verification import audit_runs
from raincheck.plans import lifecycle
from raincheck.queries.inputs import (
    create_scratch_registry,
    read_stored_features,
    tracking_log,
)
from raincheck.schemas import SAVED_MODELS, SCORING_REQUESTS
from raincheck.sources.dataset import read_table


def validation_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each logged run is eligible for registration, with any rejection reason."""
    return lifecycle.validate_runs(tracking_log(spark, folder))


def verify_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Verify that each passing run saved a loadable regression forest; store the audit results."""
    saved_models = read_table(spark, folder, SAVED_MODELS)
    audits = audit_runs(
        tracking_log(spark, folder), saved_models, create_scratch_registry(spark)
    )
    return audits.drop("export_timestamp")


def register_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each city's model versions and return the stored rows."""
    return promotion.publish_versions(
        tracking_log(spark, folder), create_scratch_registry(spark)
    )


def promote_to_production(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the logged promotion requests and return the outcome of each."""
    return promotion.apply_promotions(
        tracking_log(spark, folder), create_scratch_registry(spark)
    )


def model_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current stage and alias of each model version."""
    return lifecycle.model_stages(tracking_log(spark, folder)).drop("artifact_uri")


def compare_staging_to_prod(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the RMSE of each city's staging model with that of its production model."""
    return lifecycle.compare_staging_to_prod(tracking_log(spark, folder))


def retraining_due(spark: SparkSession, folder: str) -> DataFrame:
    """Flag cities whose production model is missing or more than a week behind the data."""
    return lifecycle.check_retraining_due(
        tracking_log(spark, folder), read_stored_features(spark, folder)
    )


def serving_version_per_request(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model version that was in production when each scoring request was received."""
    requests = read_table(spark, folder, SCORING_REQUESTS)
    return lifecycle.resolve_serving_versions(requests, tracking_log(spark, folder))
