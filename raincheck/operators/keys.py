"""Key operations: deduplication, semi and anti joins, and sequential ID generation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.runtime.scratch import materialize, materialize_with_metrics

MAX_BROADCAST_ROWS = 500_000

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_POSITION_BITS = 33


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key by `order_by`. Each task shuffles at most one row per key."""
    return _select_per_key(df, key_cols, F.min_by, order_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the last row per key by `order_by`. Each task shuffles at most one row per key."""
    return _select_per_key(df, key_cols, F.max_by, order_by)


def _select_per_key(
    df: DataFrame, key_cols: Sequence[str], agg_func, order_by: Sequence[Column | str]
) -> DataFrame:
    # `order_by` is unique within a key, so all per-column aggregates pick the same row. This lets
    # numeric rows use a hash aggregate, whereas aggregating a struct would force a sort.
    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    agg_exprs = [
        agg_func(name, sort_key).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs).select(*df.columns)


def new_rows(
    df: DataFrame, existing_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `existing_df`."""
    return df.join(existing_df.select(*join_keys), list(join_keys), "left_anti")


def semi_join_batch(
    df: DataFrame, batch_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in `batch_df`."""
    return df.join(batch_df.select(*join_keys).distinct(), list(join_keys), "left_semi")


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and, if it has few rows, broadcast it to avoid a shuffle."""
    materialized_df, metrics = materialize_with_metrics(keys_df, count=F.count("*"))
    return (
        F.broadcast(materialized_df)
        if metrics["count"] <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def dealt(
    df: DataFrame, key_cols: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by `key_cols` if `num_partitions` is set, else leave partitioning to Spark."""
    return df.repartition(num_partitions, *key_cols) if num_partitions else df


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum value of `id_col`, or 0 if there are no rows."""
    return df.agg(F.max(id_col)).first()[0] or 0


def with_sequential_ids(
    df: DataFrame, id_col: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign consecutive IDs from `after` + 1 by `order_by`, without a single-partition window."""
    indexed_df = materialize(
        df.orderBy(*order_by).withColumn(id_col, F.monotonically_increasing_id())
    )
    return indexed_df.withColumn(
        id_col, global_row_index(indexed_df, id_col) + after + 1
    )


def global_row_index(indexed_df: DataFrame, id_col: str) -> Column:
    """Convert a materialized or cached `monotonically_increasing_id` to a zero-based row index.

    Only the partition sizes are collected to the driver.
    """
    partition_id = F.shiftright(id_col, _POSITION_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return offset_array[partition_id] + F.col(id_col) % (1 << _POSITION_BITS)
