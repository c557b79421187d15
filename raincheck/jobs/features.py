"""Feature jobs: full-history backfill and incremental hourly runs."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.errors import EmptyInputError
from raincheck.functions.clock import local_run_hour
from raincheck.functions.numeric import nan_as_null
from raincheck.plans.features import FeatureOptions, build_history_features
from raincheck.plans.hourly import build_window_features, build_run_windows_between
from raincheck.plans.measures import pivot_readings
from raincheck.plans.quality import find_omitted_groups
from raincheck.runtime.scratch import cached, materialize_with_metrics
from raincheck.runtime.session import run_concurrently
from raincheck.schemas import FEATURES, TableSpec, require_columns
from raincheck.sources.table import ColumnRange, Table
from raincheck.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BACKFILL_OMISSIONS = TableSpec(
    "backfill_omissions",
    "city STRING NOT NULL, reason STRING, missing_codes STRING",
    key=("city",),
)
HOURLY_OMISSIONS = TableSpec(
    "hourly_omissions",
    "city STRING NOT NULL, run_hour TIMESTAMP_NTZ NOT NULL, reason STRING, missing_codes STRING",
    key=("city", "run_hour"),
)


class FeatureWriteResult(NamedTuple):
    """A feature write's candidate and inserted rows, with candidate, inserted and total counts."""

    rows: DataFrame
    new_rows: DataFrame
    offered: int
    inserted: int
    total: int


def store_features(
    df: DataFrame, table: Table, allow_empty: bool = False
) -> FeatureWriteResult:
    """Insert rows with a new (timestamp, city) key. Existing rows are never overwritten.

    Raises if a feature column is missing, or if the batch is empty and `allow_empty` is false.
    """
    require_columns(df, FEATURES.columns)
    df, metrics = materialize_with_metrics(
        nan_as_null(df).dropDuplicates(list(FEATURES.key)),
        offered=F.count("*"),
        first=F.min("timestamp"),
        last=F.max("timestamp"),
    )
    n_candidates = metrics["offered"]
    if not n_candidates and not allow_empty:
        raise EmptyInputError("there are no feature rows to store")
    inserted_df = table.insert_missing(
        df, ColumnRange("timestamp", metrics["first"], metrics["last"])
    )
    n_inserted, n_total = run_concurrently(
        table.spark, [inserted_df.count, table.read().count]
    )
    log.info(
        "feature rows: %d offered, %d inserted, %d in total",
        n_candidates,
        n_inserted,
        n_total,
    )
    return FeatureWriteResult(df, inserted_df, n_candidates, n_inserted, n_total)


def backfill(
    warehouse: Warehouse, options: FeatureOptions = FeatureOptions()
) -> FeatureWriteResult:
    """Build and store features for each city's full history, and record any omitted cities."""
    with cached(pivot_readings(warehouse.star().readings())) as wide_df:
        omitted_df = find_omitted_groups(
            wide_df, BACKFILL_OMISSIONS.key, options.required_codes
        )
        result, _ = run_concurrently(
            warehouse.spark,
            [
                lambda: store_features(
                    build_history_features(wide_df, options), warehouse.features
                ),
                lambda: warehouse.table(BACKFILL_OMISSIONS).replace(omitted_df),
            ],
        )
    return result


def hourly(
    warehouse: Warehouse, run_time: datetime, options: FeatureOptions = FeatureOptions()
) -> FeatureWriteResult:
    """Build and store the latest feature row for each city as of `run_time` (UTC)."""
    hour = local_run_hour(run_time)
    return run_hours(warehouse, hour, hour, options)


def run_hours(
    warehouse: Warehouse,
    first_hour: datetime,
    last_hour: datetime,
    options: FeatureOptions = FeatureOptions(),
    allow_empty: bool = False,
) -> FeatureWriteResult:
    """Run the hourly job for `first_hour` through `last_hour` (local time) in a single pass."""
    with cached(
        build_run_windows_between(warehouse.star(), first_hour, last_hour, options)
    ) as windows:
        omitted_df = find_omitted_groups(
            windows, HOURLY_OMISSIONS.key, options.required_codes
        )
        hour_range = ColumnRange("run_hour", first_hour, last_hour)
        table = warehouse.features
        result, _ = run_concurrently(
            warehouse.spark,
            [
                lambda: store_features(
                    build_window_features(windows, options), table, allow_empty
                ),
                lambda: warehouse.table(HOURLY_OMISSIONS).insert_missing(
                    omitted_df, hour_range
                ),
            ],
        )
    return result
