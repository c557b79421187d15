"""The staging table: an append-only log of items that tracks which ones have been loaded."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.operators.keys import dealt, new_rows
from raincheck.runtime.scratch import materialize
from raincheck.runtime.session import estimate_task_count
from raincheck.schemas import STAGING, TableSpec
from raincheck.sources.dataset import repartition_for_parsing
from raincheck.sources.table import ColumnRange, Table

# Rows are keyed by source response and item position, so no response is staged twice.
STAGED_ITEMS = replace(
    STAGING.with_columns("response_id BIGINT, item_pos INT"),
    key=("response_id", "item_pos"),
)
LOADED_IDS = TableSpec(
    "staging_loaded_ids", "staging_id BIGINT NOT NULL", key=("staging_id",)
)
LOAD_WATERMARK = TableSpec(
    "staging_load_mark", "through_id BIGINT NOT NULL", key=("through_id",)
)

# Approximate cap on the number of id ranges in the broadcast summary of acknowledged ids.
ID_RANGES = 1 << 19
_RANGE_BITS = (6, 10, 13, 16, 20, 26, 34, 45)


class StagingTable:
    """Immutable staged rows whose `processed` flag is derived from two small auxiliary tables.

    A load that consumes all pending rows advances a high watermark, which writes one row regardless
    of load size and lets later reads skip files. Ids increase monotonically, so the watermark never
    covers a row that the load did not read. Any other set of rows is acknowledged by id.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.rows = Table(spark, root, STAGED_ITEMS, base)
        self._ids = Table(spark, root, LOADED_IDS)
        self._mark = Table(spark, root, LOAD_WATERMARK)

    def read(self) -> DataFrame:
        """Return all rows with their current `processed` flag. A flag staged as null stays null.

        `acknowledged` is true for rows that were staged as pending and later marked as processed.
        """
        is_loaded = F.col("_listed") | (
            F.col("staging_id") <= F.lit(self._through_id())
        )
        is_acknowledged = (is_loaded & ~F.col("processed")).eqNullSafe(True)
        flags = {
            "processed": F.col("processed") | is_acknowledged,
            "acknowledged": is_acknowledged,
        }
        return self._with_listed(self.rows.read()).withColumns(flags).drop("_listed")

    def pending(self) -> DataFrame:
        """Return the rows that have not been loaded yet, repartitioned for parsing."""
        df, loaded_ids, watermark = (
            self.rows.read(),
            self._ids.read(),
            self._through_id(),
        )
        if watermark is not None:
            df, loaded_ids = (
                side.where(F.col("staging_id") > watermark) for side in (df, loaded_ids)
            )
        return new_rows(
            repartition_for_parsing(df.where("NOT processed"), "staging_id"),
            loaded_ids,
            ["staging_id"],
        )

    def acknowledge(self, df: DataFrame) -> DataFrame:
        """Mark the `staging_id`s in `df` as processed and return the newly recorded ids."""
        ids = df.select("staging_id")
        return self._ids.insert_missing(
            ids.distinct(), ColumnRange.of(ids, "staging_id")
        )

    def acknowledge_through(self, staging_id: int) -> None:
        """Mark every pending row up to and including `staging_id` as processed."""
        watermark = self._through_id()
        if watermark is None or staging_id > watermark:
            self._mark.replace(
                self._mark.spark.sql("SELECT ? AS through_id", [staging_id])
            )

    def _with_listed(self, df: DataFrame) -> DataFrame:
        """Add a `_listed` column that flags rows staged as pending and acknowledged by id.

        To avoid shuffling wide rows, the id column is joined on its own first. This resolves id
        ranges that are fully acknowledged or not at all, so only rows in mixed ranges are shuffled.
        """
        if not self._ids.version():
            return df.withColumn("_listed", F.lit(False))
        loaded_ids = self._ids.read().withColumn("_listed", F.lit(True))
        join_key = "staging_id"
        range_exprs = [F.shiftright(join_key, bits) for bits in _RANGE_BITS]
        id_count, *range_counts = loaded_ids.agg(
            F.count("*"), *map(F.approx_count_distinct, range_exprs)
        ).first()
        id_range = next(
            (expr for expr, n in zip(range_exprs, range_counts) if n <= ID_RANGES),
            range_exprs[-1],
        )
        tasks = estimate_task_count(df.sparkSession, id_count)

        def join_loaded_ids(subset_df: DataFrame) -> DataFrame:
            ids = (
                dealt(loaded_ids, [join_key], tasks).hint("shuffle_hash")
                if tasks
                else loaded_ids
            )
            return dealt(subset_df, [join_key], tasks).join(ids, join_key, "left")

        was_pending = F.col("processed").eqNullSafe(False)
        ranges_df = (
            join_loaded_ids(df.where(was_pending).select(join_key))
            .groupBy(id_range.alias("_range"))
            .agg(F.count("_listed").alias("listed"), F.count("*").alias("rows"))
            .where("listed > 0")
            .select("_range", F.expr("listed = rows").alias("_whole"))
        )
        joined_df = df.join(
            F.broadcast(materialize(ranges_df)), id_range == F.col("_range"), "left"
        )
        needs_lookup = was_pending & F.col("_whole").eqNullSafe(False)
        resolved_df = joined_df.where(~needs_lookup).select(
            *df.columns, F.col("_whole").alias("_listed")
        )
        return resolved_df.unionByName(
            join_loaded_ids(joined_df.where(needs_lookup).select(*df.columns))
        )

    def _through_id(self) -> int | None:
        watermark_row = self._mark.read().first()
        return watermark_row and watermark_row.through_id
