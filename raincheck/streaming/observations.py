"""Streaming jobs over staging: deduplication, hourly completeness and current conditions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from raincheck.functions.clock import hour_start
from raincheck.operators.keys import last_per_key, semi_join_batch
from raincheck.operators.pivot import code_bit
from raincheck.plans.staging import (
    validate_rows,
    deduplicate_observations,
    is_timely,
    usable,
)
from raincheck.runtime.scratch import cached
from raincheck.runtime.session import run_concurrently
from raincheck.schemas import TableSpec
from raincheck.sources.dataset import repartition_for_parsing
from raincheck.sources.table import KeyedTable, ColumnRange, Table
from raincheck.streaming.runner import Progress
from raincheck.weather import GRID_CELL_KEY, KNOWN_CODES, OBSERVATION_KEY

TIMELY_OBSERVATIONS = TableSpec(
    "timely_observations",
    """observed_at TIMESTAMP_NTZ, nx INT, ny INT, category_code STRING, staging_id BIGINT,
       measurement_value DECIMAL(10,2)""",
    key=OBSERVATION_KEY,
    daily_by="observed_at",
)
UNTIMELY_ROWS = replace(
    TIMELY_OBSERVATIONS.with_columns("load_timestamp TIMESTAMP_NTZ"),
    name="untimely_rows",
    key=("staging_id",),
    daily_by=None,
)
HOUR_COMPLETENESS = TableSpec(
    "hour_completeness",
    """nx INT, ny INT, hour_start TIMESTAMP_NTZ, row_count BIGINT, codes INT, complete BOOLEAN,
       code_bits INT""",
    key=(*GRID_CELL_KEY, "hour_start"),
    daily_by="hour_start",
)
CURRENT_CONDITIONS = TableSpec(
    "current_conditions",
    """nx INT, ny INT, category_code STRING, observed_at TIMESTAMP_NTZ, staging_id BIGINT,
       measurement_value DECIMAL(10,2)""",
    key=(*GRID_CELL_KEY, "category_code"),
)


def stream_first_copies(
    staged: Table, progress: Progress, timely: Table, untimely: Table
) -> StreamingQuery:
    """Deduplicate observations that arrived in time for the hourly feature job into `timely`.

    Timeliness is determined per row rather than by a watermark, so the result is independent of
    batch boundaries. Duplicates are detected against the stored output for the batch's time range,
    so no streaming state accumulates. Late rows are appended to `untimely` for the fact load.
    """

    def route_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(
            usable(
                validate_rows(repartition_for_parsing(batch_df, "staging_id")),
                "load_timestamp",
            )
        ) as valid_df:
            timely_df = valid_df.where(is_timely())
            time_range = ColumnRange.of(timely_df, "observed_at")
            run_concurrently(
                timely.spark,
                [
                    lambda: timely.insert_missing(
                        deduplicate_observations(timely_df), time_range
                    ),
                    lambda: untimely.append(valid_df.where(~is_timely()), batch_label),
                ],
            )

    return progress.follow(staged, route_batch, rising_id="staging_id")


def stream_hour_completeness(
    staged: DataFrame, progress: Progress, table: KeyedTable
) -> StreamingQuery:
    """Count rows and distinct codes per grid cell and hour, including arbitrarily late data.

    Hourly windows never close, so streaming state would be unbounded. The target table holds the
    state instead: each batch's counts are merged into the existing rows for the affected hours.
    """
    key_columns = HOUR_COMPLETENESS.key

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            F.sum("row_count").alias("row_count"),
            F.bit_or("code_bits").alias("code_bits"),
        )

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        valid_df = usable(
            validate_rows(repartition_for_parsing(batch_df, "staging_id"))
        ).withColumns(
            {
                "hour_start": hour_start(F.col("observed_at")),
                "row_count": F.lit(1),
                "code_bits": code_bit(F.col("category_code"), KNOWN_CODES),
            }
        )
        with cached(aggregate_by_key(valid_df)) as incoming_df:
            candidates_df = table.read(ColumnRange.of(incoming_df, "hour_start"))
            existing_df = semi_join_batch(
                candidates_df, incoming_df, key_columns
            ).select(*incoming_df.columns)
            code_count = F.bit_count("code_bits")
            merged_df = aggregate_by_key(incoming_df.union(existing_df))
            table.upsert(
                merged_df.withColumns(
                    {"codes": code_count, "complete": code_count == len(KNOWN_CODES)}
                ),
                batch_label,
            )

    return progress.start(staged, merge_batch)


def stream_current_conditions(
    staged: DataFrame, progress: Progress, table: KeyedTable
) -> StreamingQuery:
    """Upsert the latest value per grid cell and measure, breaking ties by lowest staging ID.

    This is a stateful aggregation, but its state is bounded at one row per cell and code.
    """
    latest_df = last_per_key(
        usable(validate_rows(staged)),
        CURRENT_CONDITIONS.key,
        "observed_at",
        F.bitwise_not("staging_id").alias("earliness"),
    )
    return progress.start(latest_df, table.upsert, mode="update")
