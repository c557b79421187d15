"""Proportionate-fair (Pfair) scheduling with exact weights, using Spark's built-in functions.

For a stream with share w, subtask j (0-based, stored in the `turn` column) is released at slot
floor(j / w) and must be scheduled before slot ceil((j + 1) / w). Earliest-deadline-first (EDF)
scheduling of released subtasks meets all deadlines, so after any number of slots every stream is
less than one subtask from its target.

The slots are partitioned into ranges that Spark tasks schedule independently. No slot is idle, so
the backlog size follows from the release times alone and determines which subtasks carry over to
the next range. The result is identical to scheduling the slots sequentially.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raincheck.runtime.scratch import materialize
from raincheck.runtime.session import get_shuffle_partitions

# Minimum number of slots per range. It only partitions the work and does not affect the schedule.
RANGE_SLOTS = 512
_LAST_SLOT = 10**18


def build_pfair_schedule(
    spark: SparkSession, weights: Mapping[int, int], slots: int
) -> DataFrame:
    """Return the `stream` and subtask index (`turn`) scheduled at each `phase` below `slots`."""
    total = sum(weights.values())
    width = max(RANGE_SLOTS, len(weights))
    shares = {
        s: _approximate_as_long_fraction(Fraction(weight, total))
        for s, weight in weights.items()
    }
    streams = build_stream_lookup(
        spark,
        numerator={s: share.numerator for s, share in shares.items()},
        denominator={s: share.denominator for s, share in shares.items()},
    )
    num_ranges = -(-slots // width)
    start = F.col("range") * width
    subtasks = materialize(_generate_subtasks(streams, num_ranges, width))
    delays = (
        _get_backlogged_subtasks(subtasks, num_ranges, width)
        .groupBy("stream", "turn")
        .count()
    )
    ready_subtasks = (
        subtasks.join(delays, ["stream", "turn"], "left")
        .withColumn("range", F.col("range") + F.coalesce("count", F.lit(0)))
        .withColumn("wanted", F.greatest(F.col("release") - start, F.lit(0)))
    )
    return (
        _assign_first_fit(ready_subtasks, width, earliest_first=True)
        .select((start + F.col("place")).alias("phase"), "stream", "turn")
        .where(F.col("phase") < slots)
    )


def build_stream_lookup(spark: SparkSession, **columns: Mapping[int, int]) -> DataFrame:
    """Build a broadcast lookup table with one row per `stream` from mappings with the same keys."""
    streams = list(next(iter(columns.values())))
    data = {
        "stream": streams,
        **{name: [c[s] for s in streams] for name, c in columns.items()},
    }
    table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in data.items()}
    )
    return F.broadcast(spark.createDataFrame(table))


def _approximate_as_long_fraction(share: Fraction) -> Fraction:
    """Return a ratio of two longs with the same releases and deadlines up to `_LAST_SLOT`.

    Releases and deadlines change only at fractions with a denominator up to `_LAST_SLOT`, so
    `share` can be replaced by the mediant of the two such fractions that bracket it.
    """
    nearest = share.limit_denominator(_LAST_SLOT)
    if nearest == share:
        return share
    (nearest_num, nearest_den), sign = nearest.as_integer_ratio(), (
        1 if share > nearest else -1
    )
    denominator = -sign * pow(nearest_num, -1, nearest_den) % nearest_den
    denominator += ((_LAST_SLOT - denominator) // nearest_den + 1) * nearest_den
    return Fraction((nearest_num * denominator + sign) // nearest_den, denominator)


def _generate_subtasks(streams: DataFrame, num_ranges: int, width: int) -> DataFrame:
    """Generate every subtask with its `release`, `deadline` and the `range` it is released in.

    `backlog` is the number of subtasks pending at its release, and `room` is the minimum backlog
    over the rest of the range.
    """
    spark = streams.sparkSession
    start = F.col("range") * width
    range_window = Window.partitionBy("range")
    desc_window = range_window.orderBy(F.desc("release"), "stream")
    backlog = F.col("released") - F.row_number().over(desc_window) - F.col("release")
    suffix_min = F.min("backlog").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spark.range(num_ranges)
        .toDF("range")
        .repartition(get_shuffle_partitions(spark), "range")
        .crossJoin(streams)
        .withColumn("first", _mul_div(start, "numerator", "denominator", up=True))
        .withColumn("end", _mul_div(start + width, "numerator", "denominator", up=True))
        .withColumn("released", F.sum("end").over(range_window))
        .where(F.col("first") < F.col("end"))
        .withColumn("turn", F.explode(F.sequence("first", F.col("end") - 1)))
        .withColumn(
            "release", _mul_div(F.col("turn"), "denominator", "numerator", up=False)
        )
        .withColumn(
            "deadline", _mul_div(F.col("turn") + 1, "denominator", "numerator", up=True)
        )
        .withColumn("backlog", backlog)
        .withColumn("room", F.least(suffix_min, F.col("released") - start - width))
        .select("range", "stream", "turn", "release", "deadline", "backlog", "room")
    )


def _get_backlogged_subtasks(
    subtasks: DataFrame, num_ranges: int, width: int
) -> DataFrame:
    """Return one row for each subtask and each `range` at whose end it is still pending.

    Of the subtasks released by a given time, the number still pending cannot exceed the minimum
    backlog since then. Within that capacity, those with the latest deadlines are carried over.
    """
    min_backlogs = subtasks.groupBy("range").agg(
        F.min(F.least("backlog", "room")).alias("low")
    )
    last_range = F.least(F.expr(f"(deadline - 1) div {width}"), F.lit(num_ranges)) - 1
    min_backlog = F.when(F.col("range") == F.col("first"), F.col("room")).otherwise(
        F.col("low")
    )
    capacity = F.min(min_backlog).over(
        Window.partitionBy("stream", "turn").orderBy("range")
    )
    candidates = (
        subtasks.withColumnRenamed("range", "first")
        .where(F.col("first") <= last_range)
        .withColumn("range", F.explode(F.sequence("first", last_range)))
        .join(min_backlogs, "range")
        .withColumn("wanted", width - capacity)
    )
    return _assign_first_fit(candidates, width, earliest_first=False).where(
        F.col("place") < width
    )


def _assign_first_fit(
    subtasks: DataFrame, width: int, earliest_first: bool
) -> DataFrame:
    """Assign each subtask the first free position (`place`) in its range at or after `wanted`.

    Subtasks are processed in (deadline, stream) order, descending unless `earliest_first` is set.
    """

    # The state uses binary and string values, which Spark copies much faster than arrays.
    def allocate(state: Column, subtask: Column) -> Column:
        def reserve(position: Column) -> Column:
            occupied = F.overlay(state["taken"], F.lit(b"1"), position + 1)
            positions = F.concat_ws(" ", state["places"], position.cast("string"))
            return F.struct(occupied.alias("taken"), positions.alias("places"))

        suffix = F.substr(state["taken"], subtask["wanted"] + 1).cast("string")
        return F.transform(
            F.array(subtask["wanted"] + F.instr(suffix, "0") - 1), reserve
        )[0]

    initial = F.struct(
        F.repeat(F.lit("0"), 2 * width).cast("binary").alias("taken"),
        F.lit(None).cast("string").alias("places"),
    )
    entry = F.struct(
        "deadline", "stream", "turn", F.col("wanted").cast("int").alias("wanted")
    )
    positions = F.split(F.aggregate("queue", initial, allocate)["places"], " ").cast(
        "array<long>"
    )
    return (
        subtasks.repartition(get_shuffle_partitions(subtasks.sparkSession), "range")
        .groupBy("range")
        .agg(F.sort_array(F.collect_list(entry), earliest_first).alias("queue"))
        .select(
            "range", F.inline(F.arrays_zip("queue", positions)).alias("entry", "place")
        )
        .select("range", "entry.stream", "entry.turn", "place")
    )


def _mul_div(number: Column, times: str, divisor: str, up: bool) -> Column:
    """Compute `number * times / divisor`, rounded down or `up`; the product may exceed a long."""
    product = number.cast("decimal(19, 0)") * F.col(times)
    return F.call_function(
        "div", product + (F.col(divisor) - 1) if up else product, F.col(divisor)
    )
