"""Queries that validate, acknowledge, export and profile the staging table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.functions.clock import wall_clock
from raincheck.jobs.load import store_rejects
from raincheck.plans import staging
from raincheck.queries.inputs import create_scratch_warehouse, read_for_parsing
from raincheck.runtime.scratch import materialize, scratch_folder
from raincheck.schemas import STAGING
from raincheck.sources.dataset import read_table
from raincheck.sources.delimited import read_delimited, write_delimited


def staging_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize pending staging rows per grid cell and date."""
    return staging.backlog(read_table(spark, folder, STAGING))


def validate_staging_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and validate each pending row, storing invalid rows as rejects."""
    warehouse = create_scratch_warehouse(spark, folder)
    validated_df = materialize(staging.validate_rows(warehouse.staging.pending()))
    store_rejects(validated_df, warehouse)
    return validated_df.select(
        "staging_id", "observed_at", "category", "measurement_value", "verdict"
    )


def mark_staging_processed(
    spark: SparkSession,
    folder: str,
    load_started: datetime = datetime(2025, 3, 6, 0, 10),
) -> DataFrame:
    """Mark the rows that were pending at `load_started` (UTC) as processed.

    Returns the full updated table; `changed` flags the acknowledged rows.
    """
    table = create_scratch_warehouse(spark, folder).staging
    arrived_after_start = (
        F.col("load_timestamp") > wall_clock(load_started)
    ).eqNullSafe(True)
    table.acknowledge(table.pending().where(~arrived_after_start))
    return table.read().select(*STAGING.columns, F.col("acknowledged").alias("changed"))


def export_staging_text(spark: SparkSession, folder: str) -> DataFrame:
    """Export staging as delimited text for SQL loaders, then read the files back."""
    export_df = staging.as_sql_text(read_for_parsing(spark, folder, STAGING))
    export_path = scratch_folder(spark, "staging-text")
    write_delimited(export_df, export_path)
    return read_delimited(spark, export_path, export_df.schema)


def conflicting_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Return observations that were staged more than once with different values."""
    return staging.conflicting_replays(read_for_parsing(spark, folder, STAGING))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize arrival latency per cell and count observations outside the hourly lookback."""
    return staging.late_arrivals(read_for_parsing(spark, folder, STAGING))


def approx_distinct_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct cell and observation counts, per date and overall."""
    return staging.estimate_distinct_counts(read_for_parsing(spark, folder, STAGING))
