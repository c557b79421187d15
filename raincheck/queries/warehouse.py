"""Queries that create, load, repair, audit and read the star schema."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.jobs import load
from raincheck.jobs.setup import create_warehouse
from raincheck.plans import dimensions, quality, reports
from raincheck.plans.staging import validate_rows, usable, with_item_fields
from raincheck.queries.inputs import (
    read_lookup_tables,
    create_scratch_warehouse,
    readings,
    read_stored_features,
    read_for_parsing,
)
from raincheck.runtime.scratch import scratch_folder
from raincheck.schemas import FACTS, SITES, STAGING
from raincheck.sources.dataset import read_table
from raincheck.sources.table import Table
from raincheck.sources.warehouse import read_star
from raincheck.weather import OBSERVATION_KEY

LOADED_FACT_COLUMNS = (*OBSERVATION_KEY, "measurement_value", "city", "is_holiday")


def create_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Set up a warehouse from the dataset, repeat the setup, and profile the stored tables."""
    root = scratch_folder(spark, "warehouse")
    read_source_table = partial(read_table, spark, folder)
    create_warehouse(spark, root, read_source_table)
    return quality.profile_columns(create_warehouse(spark, root, read_source_table))


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load job and return the inserted facts joined to their dimensions."""
    warehouse = create_scratch_warehouse(spark, folder)
    inserted_df = load.load_pending(warehouse, *read_lookup_tables(spark, folder)).facts
    return (
        warehouse.star()
        ._replace(facts=inserted_df)
        .readings()
        .select(*LOADED_FACT_COLUMNS)
    )


def _with_stored_id(dimension_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add `stored_id` after the ID column: the ID for rows in `existing_df`, otherwise null."""
    id_column, *attributes = dimension_df.columns
    is_existing = F.col(id_column) <= existing_df.agg(F.max(id_column)).scalar()
    stored_id = F.when(is_existing, F.col(id_column)).alias("stored_id")
    return dimension_df.select(id_column, stored_id, *attributes)


def _extend_dimension(table: Table, batch_df: DataFrame, folder: str) -> DataFrame:
    existing_df = table.read()
    load.extend_dimensions([table], batch_df, *read_lookup_tables(table.spark, folder))
    return _with_stored_id(table.read(), existing_df)


def _read_pending_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STAGING).where("NOT processed")


def load_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new dates from the pending rows and return the date dimension."""
    return _extend_dimension(
        create_scratch_warehouse(spark, folder).dates,
        _read_pending_rows(spark, folder),
        folder,
    )


def load_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new times of day from the pending rows and return the time dimension."""
    return _extend_dimension(
        create_scratch_warehouse(spark, folder).times,
        _read_pending_rows(spark, folder),
        folder,
    )


def load_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Insert pending grid cells that have no current row and return the location dimension."""
    return _extend_dimension(
        create_scratch_warehouse(spark, folder).locations,
        _read_pending_rows(spark, folder),
        folder,
    )


def load_dim_category(spark: SparkSession, folder: str) -> DataFrame:
    """Insert pending category codes that have no current row and return the category dimension."""
    warehouse = create_scratch_warehouse(spark, folder)
    return _extend_dimension(
        warehouse.categories, with_item_fields(warehouse.staging.pending()), folder
    )


def resolve_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the four surrogate keys for each valid staging row and flag whether all exist."""
    observations_df = usable(validate_rows(read_for_parsing(spark, folder, STAGING)))
    keyed_df = dimensions.with_surrogate_ids(
        observations_df, dimensions.get_current_ids(read_star(spark, folder))
    )
    is_resolved = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FACTS.key))
    return keyed_df.select(
        "staging_id", *FACTS.key, "measurement_value", is_resolved.alias("resolved")
    )


def merge_location_versions(
    spark: SparkSession, folder: str, effective_date: date = date(2025, 3, 10)
) -> DataFrame:
    """Merge the site list into the location dimension (SCD Type 2) and return the result."""
    warehouse = create_scratch_warehouse(spark, folder)
    existing_df = warehouse.locations.read()
    merged_df = load.update_locations(
        warehouse, read_table(spark, folder, SITES), effective_date
    )
    return _with_stored_id(merged_df, existing_df)


def compact_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the dimensions and return the resulting fact table."""
    return load.compact_star(create_scratch_warehouse(spark, folder))


def star_join_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Return every fact with the attributes of its four dimensions."""
    return read_star(spark, folder).flatten()


def weather_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each measure per city and day, per city, and overall."""
    return reports.build_weather_rollup(readings(spark, folder))


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each measure's daily quantiles across all cells."""
    return reports.estimate_measure_quantiles(readings(spark, folder))


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count key and not-null constraint violations per warehouse table and rule."""
    staging_df = read_table(spark, folder, STAGING)
    star = read_star(spark, folder)
    features_df = read_stored_features(spark, folder)
    return quality.audit_constraints(staging_df, star, features_df)


def staging_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each processed observation has exactly one fact row, with the same value."""
    return quality.reconcile_staging_with_facts(
        read_for_parsing(spark, folder, STAGING), read_star(spark, folder)
    )
