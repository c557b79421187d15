"""Provider request planning and classification of fetch outcomes."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions import clock
from raincheck.operators.grid import explode_hours
from raincheck.plans.responses import HTTP_OK, parse_responses
from raincheck.sources.provider import RetryPolicy
from raincheck.weather import GRID_CELL_KEY, SCHEDULE_MINUTE


class HourSpan(NamedTuple):
    """An inclusive range of whole local hours. Both bounds are None if the range is empty."""

    first: datetime | None
    last: datetime | None


def get_requested_span(responses: DataFrame) -> HourSpan:
    """Return the range of local hours from the earliest request to the latest."""
    bounds = (clock.local_hour(agg_func("requested_at")) for agg_func in (F.min, F.max))
    return HourSpan(*responses.agg(*bounds).first())


def build_cell_hours(sites: DataFrame, span: HourSpan) -> DataFrame:
    """Return one row per grid cell in `sites` and `local_hour` in the span."""
    cells_df = sites.select(*GRID_CELL_KEY).dropna().distinct()
    return explode_hours(cells_df, *map(clock.wall_clock, span), "local_hour")


def build_request_grid(sites: DataFrame, span: HourSpan) -> DataFrame:
    """Build one request per grid cell and hour, with provider parameters and the UTC due time."""
    hour = F.col("local_hour")
    return build_cell_hours(sites, span).select(
        *GRID_CELL_KEY,
        clock.format_compact_date(hour).alias("base_date"),
        clock.format_compact_hour(hour).alias("base_time"),
        clock.plus_minutes(clock.to_utc(hour), SCHEDULE_MINUTE).alias("due_at"),
    )


def find_missed_requests(
    sites: DataFrame, responses: DataFrame, span: HourSpan
) -> DataFrame:
    """Return the cell hours that have no valid response, with the attempt count and reason."""
    join_keys = (*GRID_CELL_KEY, "local_hour")
    attempts_df = (
        parse_responses(responses)
        .withColumn("local_hour", clock.local_hour(F.col("requested_at")))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(F.col("http_status") == HTTP_OK).alias("answered"),
            F.bool_or(F.col("reason").isNull()).alias("delivered"),
        )
    )
    reason = (
        F.when(F.col("attempts").isNull(), "never_asked")
        .when(F.col("answered"), "bad_body")
        .otherwise("no_answer")
    )
    return (
        build_cell_hours(sites, span)
        .join(attempts_df, list(join_keys), "left")
        .where(~F.col("delivered").eqNullSafe(True))
        .select(
            *join_keys,
            F.zeroifnull("attempts").alias("attempts"),
            reason.alias("reason"),
        )
    )


def classify_fetch_outcomes(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Classify each fetch under the retry policy, based on its last recorded attempt."""
    attempt_order = F.struct("attempt", "response_id")
    status = F.col("last_status")
    outcome = (
        F.when(status == HTTP_OK, "ok")
        .when(status.isNull(), "timeout")
        .when(~status.isin(*policy.statuses), "failed")
        .when(F.col("last_attempt") > policy.retries, "exhausted")
        .otherwise("retry_due")
    )
    return (
        responses.groupBy("fetch_id")
        .agg(
            *(F.min_by(axis, attempt_order).alias(axis) for axis in GRID_CELL_KEY),
            F.min_by("requested_at", attempt_order).alias("started_at"),
            F.count("*").alias("recorded"),
            F.max("attempt").alias("last_attempt"),
            F.max_by("http_status", attempt_order).alias("last_status"),
            F.max_by("response_id", attempt_order).alias("response_id"),
        )
        .withColumn("outcome", outcome)
    )
