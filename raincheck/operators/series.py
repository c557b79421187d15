"""Ordered per-key window operations that stay parallel under data skew.

A window sends all rows of a key to one task. `OrderedSeries` does that only for keys whose row
count is within the skew threshold. Skewed keys are range-partitioned into consecutive blocks,
each block is scanned independently, and a one-row summary per block propagates sums and
neighbouring values across block boundaries. Both paths give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from raincheck.operators.keys import broadcast_if_small, dealt
from raincheck.runtime.scratch import materialize
from raincheck.runtime.session import get_shuffle_partitions

MAX_ROWS_SETTING = "spark.raincheck.maxRowsPerKey"
DEFAULT_MAX_ROWS = 100_000

# High enough that a bucket of non-skewed keys stays far below the size of one skewed key.
BUCKETS_PER_TASK = 100

_BLOCK_COLUMN = "_block"
_BUCKET_COLUMN = "_bucket"


def get_max_rows_per_key(spark: SparkSession) -> int:
    """Return the skew threshold: the maximum rows of one key to send to a single task."""
    return int(spark.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS)))


def find_skewed_keys(
    df: DataFrame, key_cols: Sequence[str], tasks: int | None = None
) -> DataFrame | None:
    """Return the keys with more rows than `get_max_rows_per_key`, or None if there are none.

    Input that needs several `tasks` may have too many distinct keys to count individually, so
    rows are first counted per hash bucket. A skewed key always pushes its bucket over the
    threshold, so only the keys in those buckets are counted.
    """
    if tasks:
        bucketed_df = df.withColumn(
            _BUCKET_COLUMN, F.pmod(F.xxhash64(*key_cols), tasks * BUCKETS_PER_TASK)
        )
        skewed_buckets_df = find_skewed_keys(bucketed_df, [_BUCKET_COLUMN])
        if skewed_buckets_df is None:
            return None
        df = bucketed_df.join(skewed_buckets_df, _BUCKET_COLUMN, "left_semi")
    counts_df = df.groupBy(*key_cols).agg(F.count("*").alias("_rows"))
    skewed_keys_df = counts_df.where(
        F.col("_rows") > get_max_rows_per_key(df.sparkSession)
    ).drop("_rows")
    return None if skewed_keys_df.isEmpty() else broadcast_if_small(skewed_keys_df)


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (unmatched, matched) rows using a null-safe join against `keys_df`."""
    lookup_df = keys_df.select(F.struct(*keys_df.columns).alias("_listed"))
    join_condition = F.struct(*keys_df.columns) == F.col("_listed")
    return df.join(lookup_df, join_condition, "left_anti"), df.join(
        lookup_df, join_condition, "left_semi"
    )


def value_before(value: Column, ordered: WindowSpec) -> Column:
    """Return the nearest preceding non-null value in the window."""
    return F.last(value, ignorenulls=True).over(
        ordered.rowsBetween(Window.unboundedPreceding, -1)
    )


def value_after(value: Column, ordered: WindowSpec) -> Column:
    """Return the nearest following non-null value in the window.

    Uses `lead(value) IGNORE NULLS`, which takes one pass in the same order as `value_before`.
    An unbounded following frame would be quadratic, and a reversed window would add a sort.
    """
    return F.call_function("lead", value, F.lit(1), F.lit(None), F.lit(True)).over(
        ordered
    )


def whole(ordered: WindowSpec) -> WindowSpec:
    """Return an unbounded frame over the window partition, reusing the sort of `ordered`."""
    return ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowScan:
    """A window function and the steps needed to compute it block by block."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowScan:
    """Build a scan for the per-key cumulative sum of a non-null value, including the current row."""
    start = Window.unboundedPreceding
    return WindowScan(
        within=lambda window: F.sum(value).over(window.rowsBetween(start, 0)),
        summary=lambda _: F.sum(value),
        across=lambda block_sum, window: F.sum(block_sum).over(
            window.rowsBetween(start, -1)
        ),
        merge=lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


def previous_non_null(value: Column) -> WindowScan:
    """Build a scan for the nearest preceding non-null value within each key."""
    return WindowScan(
        within=lambda window: value_before(value, window),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=value_before,
        merge=F.coalesce,
    )


def next_non_null(value: Column) -> WindowScan:
    """Build a scan for the nearest following non-null value within each key."""
    return WindowScan(
        within=lambda window: value_after(value, window),
        summary=lambda sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
        across=value_after,
        merge=F.coalesce,
    )


def aggregate_over_key(
    agg_func: Callable[[Column], Column], value: Column
) -> WindowScan:
    """Build a scan that applies `F.sum`, `F.min` or `F.max` over all rows of each key."""
    return WindowScan(
        within=lambda window: agg_func(value).over(whole(window)),
        summary=lambda _: agg_func(value),
        across=lambda partial_agg, window: agg_func(partial_agg).over(whole(window)),
        merge=lambda _, final_agg: final_agg,
    )


@dataclass(frozen=True)
class OrderedSeries:
    """Rows partitioned by `key` and sorted by `order`, which must be unique within a key.

    `light` holds the rows of non-skewed keys and `blocks` those of skewed keys. `gathered` is
    true once a scan has repartitioned each block into its own partition.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    light: DataFrame
    blocks: DataFrame | None = None
    gathered: bool = False
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
        census: DataFrame | None = None,
        tasks: int | None = None,
    ) -> OrderedSeries:
        """Create a series, detecting skewed keys and range-partitioning them into blocks.

        If `df` is expensive to compute, pass a cheaper DataFrame to count as `census`. Its columns
        must be a subset of `key_cols`, with at least as many rows per value as `df` has.
        `tasks` sets the number of partitions in place of the session's shuffle partition count.
        """
        census = df.select(*key_cols) if census is None else census
        skewed_keys_df = find_skewed_keys(census, census.columns, tasks)
        if skewed_keys_df is None:
            return cls(
                tuple(key_cols), tuple(order_cols), dealt(df, census.columns, tasks)
            )
        non_skewed_df, skewed_df = split_by_keys(df, skewed_keys_df)
        non_skewed_df = dealt(non_skewed_df, census.columns, tasks)
        tasks = max(tasks or 0, get_shuffle_partitions(df.sparkSession))
        partitioned_df = skewed_df.repartitionByRange(tasks, *key_cols, *order_cols)
        # Range boundaries are sampled, so materialize the blocks before anything depends on them.
        blocks_df = materialize(
            partitioned_df.withColumn(_BLOCK_COLUMN, F.spark_partition_id())
        )
        return cls(
            tuple(key_cols), tuple(order_cols), non_skewed_df, blocks_df, tasks=tasks
        )

    @property
    def rows(self) -> DataFrame:
        if self.blocks is None:
            return self.light
        return self.light.unionByName(self.blocks.drop(_BLOCK_COLUMN))

    def where(self, condition: Column) -> OrderedSeries:
        return self._each(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> OrderedSeries:
        return self._each(lambda df: df.withColumns(columns))

    def scan(self, **scans: WindowScan) -> OrderedSeries:
        """Add one column per scan."""
        window = Window.partitionBy(*self.key).orderBy(*self.order)
        non_skewed_df = self.light.withColumns(
            {name: s.within(window) for name, s in scans.items()}
        )
        blocks_df = None if self.blocks is None else self._scan_blocks(scans)
        return replace(self, light=non_skewed_df, blocks=blocks_df, gathered=True)

    def summarize(self, agg_func: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Aggregate the series with `agg_func`, which must process each key independently.

        Non-skewed keys are aggregated in their existing partitions. If any key is skewed, grouping
        `rows` instead would reshuffle all keys using the session's shuffle partition count.
        """
        non_skewed_df = agg_func(self.light)
        if self.blocks is None:
            return non_skewed_df
        return non_skewed_df.unionByName(agg_func(self.blocks.drop(_BLOCK_COLUMN)))

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedSeries:
        blocks_df = None if self.blocks is None else transform(self.blocks)
        return replace(self, light=transform(self.light), blocks=blocks_df)

    def _scan_blocks(self, scans: dict[str, WindowScan]) -> DataFrame:
        block_key = (*self.key, _BLOCK_COLUMN)
        block_window = Window.partitionBy(*block_key).orderBy(*self.order)
        cross_block_window = Window.partitionBy(*self.key).orderBy(_BLOCK_COLUMN)
        summaries_df = self.blocks.groupBy(*block_key).agg(
            *(s.summary(F.struct(*self.order)).alias(name) for name, s in scans.items())
        )
        carry_cols = (
            s.across(F.col(name), cross_block_window).alias(name)
            for name, s in scans.items()
        )
        carry_df = summaries_df.select(
            F.struct(*block_key).alias("_into"), F.struct(*carry_cols).alias("_in")
        )
        num_partitions = self.tasks or get_shuffle_partitions(self.blocks.sparkSession)
        blocks_df = (
            self.blocks
            if self.gathered
            else self.blocks.repartitionById(num_partitions, _BLOCK_COLUMN)
        )
        scanned_df = blocks_df.withColumns(
            {name: s.within(block_window) for name, s in scans.items()}
        )
        merged_cols = {
            name: s.merge(F.col(name), F.col("_in")[name]) for name, s in scans.items()
        }
        return (
            scanned_df.join(
                broadcast_if_small(carry_df), F.struct(*block_key) == F.col("_into")
            )
            .withColumns(merged_cols)
            .drop("_into", "_in")
        )
