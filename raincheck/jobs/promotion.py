"""Publish model versions, stages and deployment records derived from the tracking log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from raincheck.models.registry import Registry
from raincheck.plans import lifecycle
from raincheck.runtime.scratch import materialize
from raincheck.runtime.session import run_concurrently
from raincheck.schemas import TableSpec

MODEL_VERSIONS = TableSpec(
    "model_versions",
    """city STRING NOT NULL, version INT NOT NULL, event_id BIGINT, run_id STRING,
       registered_at TIMESTAMP_NTZ, model_uri STRING, rmse DOUBLE, n_estimators INT,
       max_depth INT, is_newest BOOLEAN""",
    key=("city", "version"),
)
MODEL_STAGES = TableSpec(
    "model_stages",
    """city STRING NOT NULL, version INT NOT NULL, run_id STRING, stage STRING, alias STRING,
       promoted_at TIMESTAMP_NTZ, archived_at TIMESTAMP_NTZ""",
    key=("city", "version"),
)
DEPLOYMENTS = TableSpec(
    "deployments",
    """event_id BIGINT NOT NULL, city STRING NOT NULL, event_time TIMESTAMP_NTZ,
       version INT NOT NULL, run_id STRING, model_uri STRING NOT NULL, archived_version INT""",
    key=("event_id",),
)


def publish_versions(tracking_log: DataFrame, registry: Registry) -> DataFrame:
    """Write and return the model versions table.

    The table is fully overwritten because a late-arriving event can renumber later versions.
    """
    return registry.table(MODEL_VERSIONS).replace(
        lifecycle.model_versions(tracking_log)
    )


def promote(registry: Registry, name: str) -> Row:
    """Promote the staging version of model `name`, if any, and return the production version."""
    registry.request_promotions(registry.spark.sql("SELECT ? AS city", [name]))
    publish(registry)
    return registry.resolve(name)


def publish(registry: Registry) -> None:
    """Sync the versions, stages and deployments tables with the registry's tracking log.

    Jobs call this even if they logged nothing, to finish publishing for any interrupted job.
    """
    batch_label = f"log{registry.log.version()}"
    if not registry.table(DEPLOYMENTS).has_batch(batch_label):
        apply_promotions(registry.log.read(), registry, batch_label)


def apply_promotions(
    tracking_log: DataFrame, registry: Registry, label: str | None = None
) -> DataFrame:
    """Apply the promotion requests in the tracking log and return the outcome of each.

    All aliases and stages are updated in one write. Deployment records are inserted afterwards,
    once per promotion, so a deployment never references a version missing from the registry.
    """
    outcomes, *_ = run_concurrently(
        registry.spark,
        [
            lambda: materialize(lifecycle.promotions(tracking_log)),
            lambda: publish_versions(tracking_log, registry),
            lambda: registry.table(MODEL_STAGES).replace(
                lifecycle.model_stages(tracking_log)
            ),
        ],
    )
    promoted = outcomes.where(F.col("version").isNotNull())
    registry.table(DEPLOYMENTS).insert_missing(promoted, label=label)
    return outcomes
