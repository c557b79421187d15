"""Queries for planning API requests and ingesting responses into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raincheck.jobs.ingest import RESPONSE_QUARANTINE, ingest
from raincheck.plans import fetching, responses
from raincheck.plans.staging import with_item_fields
from raincheck.queries.inputs import create_scratch_warehouse, read_for_parsing
from raincheck.schemas import RESPONSES, SITES
from raincheck.sources.dataset import read_table, table_path

STAGED_ITEM_COLUMNS = (
    *("response_id", "item_pos", "staging_id", "raw_json"),
    *("base_date", "base_time", "nx", "ny", "category", "obsr_value"),
)


def ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest job and return the newly staged rows."""
    staged_df = ingest(
        table_path(folder, RESPONSES), create_scratch_warehouse(spark, folder)
    ).staged
    return with_item_fields(staged_df).select(*STAGED_ITEM_COLUMNS, "processed")


def request_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected hourly requests per listed grid cell over the responses' time range."""
    time_range = fetching.get_requested_span(read_table(spark, folder, RESPONSES))
    return fetching.build_request_grid(read_table(spark, folder, SITES), time_range)


def missed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the (grid cell, hour) pairs that have no valid response and need a backfill."""
    time_range = fetching.get_requested_span(read_table(spark, folder, RESPONSES))
    sites = read_table(spark, folder, SITES)
    return fetching.find_missed_requests(
        sites, read_for_parsing(spark, folder, RESPONSES), time_range
    )


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the outcome of each recorded fetch under the retry policy."""
    return fetching.classify_fetch_outcomes(read_table(spark, folder, RESPONSES))


def response_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine responses that cannot be fully staged and return the stored rows."""
    checked_df = responses.check_responses(read_for_parsing(spark, folder, RESPONSES))
    quarantine = create_scratch_warehouse(spark).table(RESPONSE_QUARANTINE)
    return quarantine.insert_missing(responses.faulty_responses(checked_df))


def response_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each valid response is complete and matches the requested grid cell and hour."""
    parsed_df = responses.parse_responses(read_for_parsing(spark, folder, RESPONSES))
    return responses.check_response_consistency(parsed_df)
