"""Verify the saved models of logged runs and store an audit record for each run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.clock import utc_now, wall_clock
from raincheck.models.registry import Registry
from raincheck.plans.saved_models import VERIFIED, verify_runs
from raincheck.schemas import TableSpec

RUN_AUDITS = TableSpec(
    "run_audits",
    """event_id BIGINT NOT NULL, city STRING NOT NULL, run_id STRING, validation_passed INT,
       artifact_status STRING, tree_count INT, node_count BIGINT, model_uri STRING,
       export_timestamp TIMESTAMP_NTZ""",
    key=("event_id",),
)


def audit_runs(
    tracking_log: DataFrame,
    saved_models: DataFrame,
    registry: Registry,
    checked_at: datetime | None = None,
) -> DataFrame:
    """Write and return an audit record per run, stamping verified runs with the check time.

    The table is fully overwritten because a later upload can replace any run's model.
    """
    exported_at = F.when(
        F.col("artifact_status") == VERIFIED, wall_clock(checked_at or utc_now())
    )
    audits = verify_runs(tracking_log, saved_models).withColumn(
        "export_timestamp", exported_at
    )
    return registry.table(RUN_AUDITS).replace(audits)
