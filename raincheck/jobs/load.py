"""Jobs that load pending staging rows into the star schema and maintain its tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.jobs.ingest import INGESTED_RESPONSES
from raincheck.operators.keys import new_rows, with_sequential_ids
from raincheck.plans import dimensions
from raincheck.plans.staging import (
    USABLE,
    validate_rows,
    deduplicate_observations,
    usable,
)
from raincheck.plans.star import StarSchema
from raincheck.runtime.scratch import materialize_with_metrics
from raincheck.runtime.session import run_concurrently
from raincheck.schemas import FACTS, TableSpec
from raincheck.sources.dataset import empty_table
from raincheck.sources.table import ColumnRange, Table
from raincheck.sources.warehouse import Warehouse
from raincheck.weather import GRID_CELL_KEY, OBSERVATION_KEY

log = logging.getLogger(__name__)

STAGING_REJECTS = TableSpec(
    "staging_rejects",
    """staging_id BIGINT NOT NULL, verdict STRING NOT NULL, raw_json STRING,
       base_date DATE, base_time STRING, nx INT, ny INT""",
    key=("staging_id",),
)
COMPACTED_FACTS = FACTS.with_columns("merged BIGINT")

# Maximum number of keys (up to 16 bytes each) that a load broadcasts to filter existing facts.
MAX_BROADCAST_KEYS = 2_000_000
_MINUTES_PER_DAY = 24 * 60

# Every load scans the dimensions in full, so compact them after this many small appends.
MAX_DIMENSION_APPENDS = 24


class LoadResult(NamedTuple):
    """The facts inserted by a run, and statistics on the staging rows it read."""

    facts: DataFrame
    rows: int
    rejected: int
    last_id: int | None


def load_pending(
    warehouse: Warehouse, sites: DataFrame, holidays: DataFrame
) -> LoadResult:
    """Load all pending staging rows, then mark them as processed, including rejected rows."""
    result = load_rows(warehouse.staging.pending(), warehouse, sites, holidays)
    if result.rows:
        warehouse.staging.acknowledge_through(result.last_id)
    return result


def load_rows(
    staged: DataFrame, warehouse: Warehouse, sites: DataFrame, holidays: DataFrame
) -> LoadResult:
    """Extend the dimensions, then insert the earliest record of each new observation.

    Dimensions are written first to preserve referential integrity. Every write inserts only
    missing rows, so the load is idempotent and safe to restart between writes.
    """
    items = staged.select(
        "staging_id", "raw_json", "base_date", "base_time", *GRID_CELL_KEY
    )
    checked, stats = materialize_with_metrics(
        validate_rows(items),
        read=F.count("*"),
        rejected=F.count_if(F.col("verdict") != USABLE),
        first_id=F.min("staging_id"),
        last_id=F.max("staging_id"),
        days=F.collect_set(F.unix_date("base_date")),
    )
    if not stats["read"]:
        return LoadResult(empty_table(warehouse.spark, FACTS), 0, 0, None)

    id_range = ColumnRange("staging_id", stats["first_id"], stats["last_id"])
    existing, dimension_keys, _ = run_concurrently(
        warehouse.spark,
        [
            partial(
                _read_candidate_duplicates,
                warehouse.star(),
                checked,
                stats["read"],
                stats["days"],
            ),
            partial(extend_dimensions, warehouse.dimensions, checked, sites, holidays),
            partial(store_rejects, checked, warehouse, id_range),
        ],
    )

    new_readings = new_rows(
        deduplicate_observations(usable(checked)), existing, OBSERVATION_KEY
    )
    facts = warehouse.facts.append(
        dimensions.with_surrogate_ids(new_readings, dimension_keys)
    )
    log.info(
        "loaded %d staging rows, of which %d were rejected",
        stats["read"],
        stats["rejected"],
    )
    return LoadResult(facts, stats["read"], stats["rejected"], stats["last_id"])


def _read_candidate_duplicates(
    star: StarSchema, checked: DataFrame, rows: int, days: list[int]
) -> DataFrame:
    """Return existing readings that a batch of `rows` rows on the epoch `days` could duplicate.

    To avoid shuffling whole days of facts for a few late-arriving rows, the scan is filtered to the
    batch's grid cells and timestamps, or only its timestamps if there are too many keys to broadcast.
    """
    readings = star.on_dates(F.unix_date("base_date").isin(days)).readings()
    if rows <= MAX_BROADCAST_KEYS:
        join_keys = ["observed_at", *GRID_CELL_KEY]
    elif len(days) * _MINUTES_PER_DAY <= MAX_BROADCAST_KEYS:
        join_keys = ["observed_at"]
    else:
        return readings
    return readings.join(
        F.broadcast(checked.select(*join_keys).distinct()), join_keys, "left_semi"
    )


def extend_dimensions(
    tables: Sequence[Table], batch: DataFrame, sites: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Append a dimension row per new natural key, assigning the next surrogate ids in key order.

    Returns every key with its id. Dimensions with no new keys are not written.
    """
    metrics = {}
    for name in (table.spec.name for table in tables):
        in_dimension = F.col("dimension") == name
        metrics[f"last_{name}"] = F.zeroifnull(
            F.max(F.when(in_dimension, F.col("stored_id")))
        )
        metrics[f"new_{name}"] = F.count_if(in_dimension & F.col("is_new"))
    existing = {table.spec: table.read() for table in tables}
    keys, metrics = materialize_with_metrics(
        dimensions.match_natural_keys(batch, existing), **metrics
    )
    to_extend = {
        table.spec.name: table for table in tables if metrics[f"new_{table.spec.name}"]
    }
    if not to_extend:
        return keys

    # Number all new keys together, ordered by dimension, then offset to each dimension's next id.
    sort_columns = ["dimension", *chain(*map(dimensions.NATURAL_KEYS.get, existing))]
    offsets, running_count = [], 0
    for name in sorted(to_extend):
        offsets.append(
            F.when(F.col("dimension") == name, metrics[f"last_{name}"] - running_count)
        )
        running_count += metrics[f"new_{name}"]
    new_keys = with_sequential_ids(keys.where("is_new"), "id", sort_columns)
    new_keys = new_keys.withColumn("id", F.col("id") + F.coalesce(*offsets))

    def append(table: Table) -> None:
        dimension_keys = new_keys.where(F.col("dimension") == table.spec.name)
        rows = dimensions.with_dimension_attributes(
            table.spec, dimension_keys, sites, holidays
        )
        table.append(rows.withColumnRenamed("id", *table.spec.key))
        table.compact(min_appends=MAX_DIMENSION_APPENDS)

    run_concurrently(
        batch.sparkSession, (partial(append, table) for table in to_extend.values())
    )
    return keys.where("NOT is_new").unionByName(new_keys)


def store_rejects(
    checked: DataFrame, warehouse: Warehouse, within: ColumnRange | None = None
) -> None:
    """Write staging rows that failed validation to the rejects table, with their `verdict`."""
    rejects = checked.where(F.col("verdict") != USABLE)
    warehouse.table(STAGING_REJECTS).insert_missing(rejects, within)


def update_locations(warehouse: Warehouse, sites: DataFrame, on: date) -> DataFrame:
    """Expire outdated location rows and insert their new versions (SCD Type 2) in one write.

    Returns the stored dimension, including each row's `change`.
    """
    table = warehouse.locations
    merged = dimensions.merge_location_versions(table.read(), sites, on)
    return warehouse.table(table.spec.with_columns("change STRING")).replace(merged)


def compact_warehouse(warehouse: Warehouse) -> None:
    """Deduplicate the star schema and compact hourly appends to other frequently read tables."""
    compact_star(warehouse)
    tables = (
        warehouse.staging.rows,
        warehouse.features,
        warehouse.table(INGESTED_RESPONSES),
    )
    run_concurrently(
        warehouse.spark, (partial(table.compact, min_appends=2) for table in tables)
    )


def compact_star(warehouse: Warehouse) -> DataFrame:
    """Deduplicate dimension rows and the facts that reference them; return the stored facts.

    The facts are replaced first. They then reference only rows present in both the old and new
    dimensions, so referential integrity holds if the job is interrupted at any point.
    """
    facts, *deduped_dims = warehouse.star().compacted()
    stored_facts = warehouse.table(COMPACTED_FACTS).replace(facts)
    run_concurrently(
        warehouse.spark,
        (
            partial(table.replace, rows)
            for table, rows in zip(warehouse.dimensions, deduped_dims)
        ),
    )
    return stored_facts
