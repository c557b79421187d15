"""Batch scoring jobs for captured requests and stored feature rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.errors import ModelError
from raincheck.models.city_forests import predict_with_trees
from raincheck.models.registry import ALL_CITIES, Registry, filter_for_model
from raincheck.operators.keys import broadcast_if_small
from raincheck.plans import lifecycle, requests
from raincheck.plans.lifecycle import PROD
from raincheck.plans.saved_models import get_verified_trees
from raincheck.runtime.scratch import cached, materialize
from raincheck.runtime.session import run_concurrently
from raincheck.schemas import TableSpec
from raincheck.sources.table import ColumnRange, Table

RESPONSES = TableSpec(
    "responses",
    """request_id BIGINT NOT NULL, city STRING, y_pred ARRAY<DOUBLE>, y_true ARRAY<DOUBLE>,
       time STRING""",
    key=("request_id",),
    file_format="json",
)
REFUSED_REQUESTS = TableSpec(
    "refused_requests",
    """request_id BIGINT NOT NULL, city STRING, reason STRING NOT NULL, captures BIGINT,
       content_type STRING, body STRING""",
    key=("request_id",),
)
UNSERVED_REQUESTS = TableSpec(
    "unserved_requests", "request_id BIGINT NOT NULL, city STRING", key=("request_id",)
)
UNSCORABLE_ROWS = TableSpec(
    "unscorable_rows",
    "request_id BIGINT NOT NULL, row_pos INT NOT NULL, reason STRING NOT NULL, sent ARRAY<STRING>",
    key=("request_id", "row_pos"),
)


def handle_requests(
    captures: DataFrame, output: str, handler: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse requests once, pass the scorable rows to `handler`, and quarantine the rest."""
    spark = captures.sparkSession
    with (
        cached(
            requests.validate_requests(requests.parse_requests(captures))
        ) as validated,
        cached(requests.explode_request_rows(validated)) as rows,
    ):
        id_range = ColumnRange.of(validated, "request_id")
        rejected = requests.refused_requests(validated)
        unscorable = requests.get_unscorable_rows(rows)
        responses, *_ = run_concurrently(
            spark,
            [
                lambda: handler(requests.get_scorable_rows(rows)),
                lambda: Table(spark, output, REFUSED_REQUESTS).insert_missing(
                    rejected, id_range
                ),
                lambda: Table(spark, output, UNSCORABLE_ROWS).insert_missing(
                    unscorable, id_range
                ),
            ],
        )
    return responses


def answer_requests(
    captures: DataFrame, registry: Registry, output: str, name: str = ALL_CITIES
) -> DataFrame:
    """Score requests for the production model `name` and write the results under `output`."""
    model = registry.load(name, PROD)

    def score_and_write(rows: DataFrame) -> DataFrame:
        return write_responses(model.predict(rows), output)

    return handle_requests(filter_for_model(captures, name), output, score_and_write)


def answer_requests_by_city(
    captures: DataFrame, registry: Registry, output: str
) -> DataFrame:
    """Score each request with its city's production model, and record requests with no model."""

    def score_and_write(rows: DataFrame) -> DataFrame:
        scored = materialize(score_by_city(rows, registry))
        has_model = F.col("version").isNotNull()
        unserved = (
            scored.where(~has_model).select(*UNSERVED_REQUESTS.columns).distinct()
        )
        Table(registry.spark, output, UNSERVED_REQUESTS).insert_missing(unserved)
        return write_responses(scored.where(has_model), output)

    return handle_requests(captures, output, score_and_write)


def write_responses(scored: DataFrame, output: str) -> DataFrame:
    """Write one JSON line per previously unanswered request and return the new responses."""
    table = Table(scored.sparkSession, output, RESPONSES)
    id_range = ColumnRange.of(scored, "request_id") if table.version() else None
    return table.insert_missing(requests.responses(scored), id_range)


def score_with_alias(
    features: DataFrame, registry: Registry, name: str = ALL_CITIES, alias: str = PROD
) -> DataFrame:
    """Add `y_pred` and `version` using the version of model `name` that `alias` points to."""
    model_version = registry.resolve(name, alias)
    scored = registry.load_artifact(model_version.artifact_uri).predict(features)
    return scored.withColumn("version", F.lit(model_version.version))


def score_by_city(
    features: DataFrame, registry: Registry, alias: str = PROD
) -> DataFrame:
    """Add `y_pred` and `version` using per-city models; both are null for cities with no model.

    A single join selects the active trees, regardless of how many training jobs produced them.
    """
    versions = _get_versions_by_alias(registry.log.read(), alias)
    if versions.isEmpty():
        raise ModelError(f"no city has a model with the alias {alias!r}")
    # Hash the URIs to keep the join key small regardless of URI length.
    uri_hash = F.unhex(F.sha2("artifact_uri", 256)).alias("artifact")
    active_keys = broadcast_if_small(versions.select(uri_hash))
    trees = (
        registry.city_trees.read()
        .select("*", uri_hash)
        .join(active_keys, "artifact", "semi")
    )
    return predict_with_trees(features, trees).join(
        versions.drop("artifact_uri"), "city", "left"
    )


def score_with_uploaded_models(
    features: DataFrame,
    tracking_log: DataFrame,
    saved_models: DataFrame,
    alias: str = PROD,
) -> DataFrame:
    """Score like `score_by_city`, using forests uploaded by past runs to avoid retraining.

    A city whose upload is missing or fails verification gets a `version` but a null `y_pred`.
    """
    versions = _get_versions_by_alias(tracking_log, alias)
    scored = predict_with_trees(features, get_verified_trees(versions, saved_models))
    return scored.join(versions.drop("artifact_uri"), "city", "left")


def _get_versions_by_alias(tracking_log: DataFrame, alias: str) -> DataFrame:
    stages = lifecycle.model_stages(tracking_log.where(F.col("city") != ALL_CITIES))
    versions = stages.where(F.col("alias") == alias)
    return materialize(versions.select("city", "version", "artifact_uri"))
