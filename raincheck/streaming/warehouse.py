"""Streaming loads for the staging table and the star schema.

Both run the corresponding batch job on each micro-batch. Those jobs only insert missing rows, so
reprocessing a batch is idempotent and late data is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from raincheck.jobs.ingest import stage_responses
from raincheck.jobs.load import load_rows
from raincheck.sources.dataset import repartition_for_parsing
from raincheck.sources.table import Table
from raincheck.sources.warehouse import Warehouse
from raincheck.streaming.runner import Progress


def stream_ingest(
    responses: DataFrame | Table, progress: Progress, warehouse: Warehouse
) -> StreamingQuery:
    """Stage responses from a streaming DataFrame or from a table's committed appends."""
    start_query = progress.follow if isinstance(responses, Table) else progress.start
    return start_query(
        responses, lambda batch_df, _: stage_responses(batch_df, warehouse)
    )


def stream_star_load(
    staged: Table,
    progress: Progress,
    warehouse: Warehouse,
    sites: DataFrame,
    holidays: DataFrame,
    acknowledge: bool = False,
) -> StreamingQuery:
    """Load staging rows into the star schema.

    First-write-wins semantics require staging IDs to increase from one write to the next. With
    `acknowledge`, intended for the warehouse's own staging table, only unprocessed rows are
    loaded, and they are then marked as processed.
    """

    def load_batch(batch_df: DataFrame, _: str) -> None:
        batch_df = batch_df.where("NOT processed") if acknowledge else batch_df
        load_rows(
            repartition_for_parsing(batch_df, "staging_id"), warehouse, sites, holidays
        )
        if acknowledge:
            warehouse.staging.acknowledge(batch_df)

    return progress.follow(staged, load_batch, rising_id="staging_id")
