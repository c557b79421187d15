"""Ingest job: parse landed responses into staging rows."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.errors import EmptyInputError
from raincheck.functions.clock import utc_now, wall_clock
from raincheck.operators.keys import new_rows, global_row_index
from raincheck.plans.responses import (
    check_responses,
    faulty_responses,
    explode_response_items,
)
from raincheck.runtime.scratch import cached
from raincheck.runtime.session import run_concurrently, get_shuffle_partitions
from raincheck.schemas import RESPONSES, TableSpec
from raincheck.sources.dataset import empty_table
from raincheck.sources.staging import STAGED_ITEMS
from raincheck.sources.table import ColumnRange, Table, read_committed
from raincheck.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RESPONSE_QUARANTINE = TableSpec(
    "response_quarantine",
    """response_id BIGINT NOT NULL, nx INT, ny INT, requested_at TIMESTAMP_NTZ,
       reason STRING NOT NULL, bad_items INT, body STRING""",
    key=("response_id",),
)
ITEM_QUARANTINE = TableSpec(
    "item_quarantine",
    """response_id BIGINT NOT NULL, item_pos INT NOT NULL, nx INT, ny INT,
       reason STRING NOT NULL, raw_json STRING""",
    key=("response_id", "item_pos"),
)
# Written last, so any response listed here is fully processed and can be skipped.
INGESTED_RESPONSES = TableSpec(
    "ingested_responses",
    "response_id BIGINT NOT NULL, items INT NOT NULL",
    key=("response_id",),
)


class IngestResult(NamedTuple):
    """A run's newly staged rows, total input item count and quarantined response count."""

    staged: DataFrame
    items: int
    faulty_responses: int


def ingest(
    landing: str, warehouse: Warehouse, loaded_at: datetime | None = None
) -> IngestResult:
    """Stage responses from the table or Parquet folder `landing`; raise if there are no items."""
    responses = read_committed(warehouse.spark, landing, RESPONSES)
    result = stage_responses(responses, warehouse, loaded_at)
    if not result.items:
        raise EmptyInputError(f"no response in {landing} holds an item")
    return result


def stage_responses(
    responses: DataFrame, warehouse: Warehouse, loaded_at: datetime | None = None
) -> IngestResult:
    """Append one pending staging row per item, and quarantine invalid responses and items.

    Previously ingested responses are not parsed again. Each write skips existing rows, so a
    partially completed run is safe to retry.
    """
    spark = warehouse.spark
    ingested_table = warehouse.table(INGESTED_RESPONSES)
    unprocessed, prior_item_count = _find_unprocessed_responses(
        responses, ingested_table
    )
    partitioned = unprocessed.repartitionByRange(
        get_shuffle_partitions(spark), "response_id"
    )
    ordered = partitioned.sortWithinPartitions("response_id")
    indexed = check_responses(ordered).withColumn(
        "place", F.monotonically_increasing_id()
    )
    with cached(indexed) as checked:
        item_count = F.array_size("items")
        valid_item_count = F.zeroifnull(item_count - F.col("bad_items"))
        stats = checked.agg(
            F.min("response_id").alias("first_id"),
            F.max("response_id").alias("last_id"),
            F.zeroifnull(F.max(item_count)).alias("widest"),
            F.zeroifnull(F.sum(valid_item_count)).alias("items"),
            F.count("reason").alias("faulty"),
        ).first()
        if stats.first_id is None:
            return IngestResult(empty_table(spark, STAGED_ITEMS), prior_item_count, 0)
        id_range = ColumnRange("response_id", stats.first_id, stats.last_id)
        staging = warehouse.staging.rows

        # Reserve a fixed-size block of ids per response. Ids ordered by response and position can
        # then be computed arithmetically, so the items are staged without a shuffle.
        id_offset = global_row_index(checked, "place") * stats.widest
        staging_id = id_offset + F.col("item_pos") + staging.last_id("staging_id") + 1
        items = explode_response_items(checked, "place")
        has_date = F.col("base_date").isNotNull()
        staging_rows = items.where(has_date).withColumns(
            {
                "staging_id": staging_id,
                "load_timestamp": wall_clock(loaded_at or utc_now()),
                "processed": F.lit(False),
            }
        )
        undated = items.where(~has_date).withColumn("reason", F.lit("bad_date"))
        invalid = faulty_responses(checked)
        staged, *_ = run_concurrently(
            spark,
            [
                lambda: staging.insert_missing(staging_rows, id_range),
                lambda: warehouse.table(RESPONSE_QUARANTINE).insert_missing(
                    invalid, id_range
                ),
                lambda: warehouse.table(ITEM_QUARANTINE).insert_missing(
                    undated, id_range
                ),
            ],
        )
        ingested_table.append(
            checked.select("response_id", valid_item_count.alias("items"))
        )
    log.info(
        "read %d items; %d responses are quarantined", stats["items"], stats.faulty
    )
    return IngestResult(staged, prior_item_count + stats["items"], stats.faulty)


def _find_unprocessed_responses(
    responses: DataFrame, ingested: Table
) -> tuple[DataFrame, int]:
    """Return the responses not yet ingested, and the item count of those already ingested.

    Only ids are compared. Bodies are read only within the range of new ids, which prunes old files.
    """
    if not ingested.version():
        return responses, 0
    processed = ingested.read(ColumnRange.of(responses, "response_id"))
    new_id = F.when(F.col("items").isNull(), F.col("response_id"))
    joined = responses.select("response_id").join(processed, "response_id", "left")
    low, high, n_items = joined.agg(
        F.min(new_id), F.max(new_id), F.zeroifnull(F.sum("items"))
    ).first()
    id_range = ColumnRange("response_id", low, high)
    return (
        new_rows(id_range.select(responses), ingested.read(id_range), ["response_id"]),
        n_items,
    )
