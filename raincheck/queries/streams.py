"""Queries that run each streaming job until it has processed all available data.

Order-independent jobs stream the dataset's files in place. For order-dependent jobs, the table
is replayed in the required order, and the stream is stopped and restarted between batches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from raincheck import schemas
from raincheck.plans.hourly import RUN_FEATURES
from raincheck.plans.staging import observation_time, with_item_fields
from raincheck.queries.ingestion import STAGED_ITEM_COLUMNS
from raincheck.queries.inputs import (
    read_lookup_tables,
    create_scratch_warehouse,
    tracking_log,
)
from raincheck.queries.scoring import create_serving_registry
from raincheck.queries.warehouse import LOADED_FACT_COLUMNS
from raincheck.runtime.scratch import scratch_folder
from raincheck.schemas import STAGING, TableSpec
from raincheck.sources.dataset import read_table
from raincheck.sources.table import KeyedTable, Table
from raincheck.sources.warehouse import read_star
from raincheck.streaming import models, observations
from raincheck.streaming import warehouse as loading
from raincheck.streaming.features import (
    LATE_READINGS,
    PENDING_READINGS,
    HourlyFeatureStream,
)
from raincheck.streaming.runner import Progress, read_file_stream, replay


def _open_dataset_stream(
    spark: SparkSession, folder: str, spec: TableSpec
) -> tuple[DataFrame, Progress]:
    # A file stream source needs a directory or glob, but a dataset's table may be a single file.
    pattern = f"{folder.rstrip('/')}/{{{spec.name}.parquet}}"
    return read_file_stream(spark, pattern, spec), Progress(
        scratch_folder(spark, "progress")
    )


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all responses into an empty staging table and return the staged rows."""
    warehouse = create_scratch_warehouse(spark)
    responses_df, stream_config = _open_dataset_stream(spark, folder, schemas.RESPONSES)
    loading.stream_ingest(responses_df, stream_config, warehouse).awaitTermination()
    return with_item_fields(warehouse.staging.rows.read()).select(*STAGED_ITEM_COLUMNS)


def stream_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream staging into an empty star schema and return the facts joined to their dimensions."""
    warehouse, (sites, holidays) = create_scratch_warehouse(spark), read_lookup_tables(
        spark, folder
    )
    start_query = partial(
        loading.stream_star_load, warehouse=warehouse, sites=sites, holidays=holidays
    )
    replay(
        read_table(spark, folder, STAGING),
        STAGING,
        "staging_id",
        warehouse.root,
        start_query,
    )
    return warehouse.star().readings().select(*LOADED_FACT_COLUMNS)


def stream_hourly_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all facts through the hourly job in event-time order and return the feature table."""
    star = read_star(spark, folder)
    root = scratch_folder(spark, "stream")
    tables = (
        Table(spark, root, spec)
        for spec in (RUN_FEATURES, PENDING_READINGS, LATE_READINGS)
    )
    job = HourlyFeatureStream(lambda: star, *tables)
    facts_df = (
        star.facts.join(star.dates, "date_id", "left")
        .join(star.times, "time_id", "left")
        .withColumn("observed_at", observation_time())
    )
    replay(facts_df, schemas.FACTS, "observed_at", root, job.start)
    job.finish()
    return job.features.read()


def stream_dedup_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the staging stream, keeping the first on-time record of each observation."""
    root = scratch_folder(spark, "stream")
    timely_table = Table(spark, root, observations.TIMELY_OBSERVATIONS)
    untimely_table = Table(spark, root, observations.UNTIMELY_ROWS)
    start_query = partial(
        observations.stream_first_copies, timely=timely_table, untimely=untimely_table
    )
    replay(read_table(spark, folder, STAGING), STAGING, "staging_id", root, start_query)
    return timely_table.read()


def stream_hour_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the staging stream has delivered all measures for each cell and hour."""
    root = scratch_folder(spark, "stream")
    table = KeyedTable(
        spark, root, observations.HOUR_COMPLETENESS, compact_every=7 * 24
    )
    staging_df, stream_config = _open_dataset_stream(spark, folder, STAGING)
    observations.stream_hour_completeness(
        staging_df, stream_config, table
    ).awaitTermination()
    return table.read().drop("code_bits")


def stream_latest_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest value for each cell and measure in the staging stream."""
    table = KeyedTable(
        spark, scratch_folder(spark, "stream"), observations.CURRENT_CONDITIONS
    )
    staging_df, stream_config = _open_dataset_stream(spark, folder, STAGING)
    observations.stream_current_conditions(
        staging_df, stream_config, table
    ).awaitTermination()
    return table.read()


def stream_model_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the tracking log in write order and return each city's model aliases."""
    root = scratch_folder(spark, "stream")
    history = Table(spark, root, models.ALIAS_HISTORY)
    aliases = KeyedTable(spark, root, models.MODEL_ALIASES)
    start_query = partial(models.stream_aliases, history=history, aliases=aliases)
    replay(
        tracking_log(spark, folder), schemas.TRACKING_LOG, "event_id", root, start_query
    )
    return aliases.read()


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return a prediction for every scorable row in the request stream."""
    registry = create_serving_registry(spark, folder)
    output_path = scratch_folder(spark, "scoring")
    requests_df, stream_config = _open_dataset_stream(
        spark, folder, schemas.SCORING_REQUESTS
    )
    models.stream_predictions(
        requests_df, stream_config, registry, output_path
    ).awaitTermination()
    return Table(spark, output_path, models.REQUEST_PREDICTIONS).read().drop("version")
