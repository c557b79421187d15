"""Pack groups of rows into shards using best-fit-decreasing, without splitting any group.

Spark computes the group sizes and their histogram. Only the histogram is packed on the driver
(see `bin_packing`): n distinct sizes sum to at least n(n + 1)/2, so it grows at most with roughly
the square root of the corpus size. Spark then numbers the groups of each size and the rows of
each group, and joins them to the resulting shard assignments.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.llm.bin_packing import best_fit_decreasing, capacity_for
from raincheck.llm.frames import (
    skew_aware_left_join,
    unwrap_rows,
    with_offset,
    wrap_rows,
)
from raincheck.runtime.scratch import materialize

# Join same-size groups to their assignments in pages, so a common size is not a hot join key.
GROUPS_PER_PAGE = 256
_RUN_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("bytes", "rows", "first", "end", "shard", "first_slot")
)


def pack_shards(
    rows: DataFrame,
    group: Column,
    size: Column,
    capacity: int | None = None,
    shards: int | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both numbered consecutively from 0.

    Rows with the same `group` share a shard and have adjacent slots. Pass either `capacity` (the
    shard size limit) to minimize the shard count, or `shards` (the maximum shard count) to balance
    shard sizes. A group that exceeds the capacity gets its own shard.

    Null group keys form a single group, and sizes that are null or below 1 count as 1. Same-size
    groups, and the rows within a group, are ordered by hash, so the result is independent of input
    order and partitioning. Duplicate rows and rows with a null id each get a slot. Existing
    `shard` and `slot` columns are replaced, and empty input produces empty output.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    items = wrap_rows(
        rows,
        group=F.struct(group.alias("key")),
        size=F.greatest(size.cast("long"), F.lit(1)),
        draw=F.xxhash64(id_col),
        id=F.col(id_col),
    )
    groups = materialize(
        items.groupBy("group").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows")
        )
    )
    assignments = _plan_shard_assignments(groups, capacity, shards).withColumn(
        "page",
        F.explode(
            F.expr(
                f"sequence(first div {GROUPS_PER_PAGE}, (end - 1) div {GROUPS_PER_PAGE})"
            )
        ),
    )
    hashed_groups = groups.withColumn("draw", F.xxhash64("group"))
    assigned_groups = materialize(
        with_offset(
            hashed_groups, ["bytes", "rows"], ["draw", "group"], F.lit(1), "number"
        )
        .withColumn("page", F.expr(f"number div {GROUPS_PER_PAGE}"))
        .join(assignments, ["bytes", "rows", "page"])
        .where("first <= number AND number < end")
        .selectExpr(
            "group",
            "rows",
            "int(shard)",
            "first_slot + (number - first) * rows AS start",
        )
    )
    members = with_offset(items, ["group"], ["draw", "id", "size"], F.lit(1), "member")
    packed = skew_aware_left_join(
        members, assigned_groups, "group", "rows", F.col("member")
    )
    return unwrap_rows(
        packed.withColumn("slot", F.expr("start + member")), "shard", "slot"
    )


def write_shards(packed: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard and sorted by slot."""
    packed.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _plan_shard_assignments(
    groups: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    """For each (size, row count), map ranges of group numbers to a shard and starting slot."""
    buckets = groups.groupBy("bytes", "rows").count().toArrow()
    buckets = buckets.sort_by([("bytes", "descending"), ("rows", "descending")])
    sizes, row_counts, group_counts = (column.to_pylist() for column in buckets.columns)
    histogram = list(zip(sizes, group_counts))
    next_slot, assignments = Counter(), []
    for bucket, first, end, shard in best_fit_decreasing(
        histogram, capacity or capacity_for(histogram, shards)
    ):
        assignments.append(
            (sizes[bucket], row_counts[bucket], first, end, shard, next_slot[shard])
        )
        next_slot[shard] += (end - first) * row_counts[bucket]
    table = pa.Table.from_struct_array(pa.array(assignments, pa.struct(_RUN_SCHEMA)))
    return groups.sparkSession.createDataFrame(table)
