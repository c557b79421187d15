"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

After any number of slots, every source is less than one block from its target. The schedule's
period is the sum of the integer weights. It is computed for one period, or for the whole mixture if
that is shorter, and joined to the documents' block numbers. All row processing uses Spark's
built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.llm.frames import unwrap_rows, with_offset, wrap_rows
from raincheck.llm.pfair import build_stream_lookup, build_pfair_schedule
from raincheck.runtime.scratch import materialize, materialize_with_metrics

Weights = Mapping[str | None, float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    slots: int | None = None,
    size: str | None = None,
    block_size: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Interleave sources by weight, adding each row's `slot`, `offset` in the slot, and `epoch`.

    Each source is shuffled using `seed` and split into blocks of `block_size` documents, or
    `block_size` units of the `size` column (e.g. tokens). A document belongs to the block it starts
    in. The mixture order is (slot, offset). By default it ends when the first source is exhausted,
    so nothing repeats. If `slots` is given, exhausted sources start a new epoch.

    The weight under the key None is shared by the null source and all unlisted sources; without it
    they are dropped. The weight of an empty source is redistributed to the others. Deadline ties go
    to the source that sorts first. A size that is null or below 1 counts as 1. Duplicate rows and
    rows with a null id are scheduled like any other, and text is not inspected. The three added
    columns overwrite existing columns of the same name. Empty input gives empty output.
    """
    if block_size < 1 or any(not 0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "block_size must be positive, and weights finite and not negative"
        )
    spark = docs.sparkSession
    names = [*sorted(name for name in weights if name is not None), None]
    rows = wrap_rows(
        docs,
        name=F.col(source_col).cast("string"),
        draw=F.xxhash64(F.lit(seed), id_col),
        id=F.col(id_col),
        size=_size(size),
    )
    source_lookup = pa.table(
        {"name": pa.array(names, pa.string()), "stream": range(len(names))}
    )
    rows = rows.join(F.broadcast(spark.createDataFrame(source_lookup)), "name", "left")
    rows = rows.fillna({"stream": len(names) - 1})

    stream_sizes = dict(rows.groupBy("stream").agg(F.sum("size")).collect())
    shares = integer_weights(
        {s: weights.get(names[s], 0) for s in sorted(stream_sizes)}
    )
    block_counts = {stream: -(-stream_sizes[stream] // block_size) for stream in shares}
    total_weight = sum(shares.values())
    # A mixture without repeats ends before the deadline of any source's first missing block.
    deadlines = (
        -(-(block_counts[s] + 1) * total_weight // weight)
        for s, weight in shares.items()
    )
    period = min(
        total_weight, min(deadlines, default=0) if slots is None else max(slots, 1)
    )
    schedule = materialize(build_pfair_schedule(spark, shares, period))

    def count_released_blocks(num_slots: int) -> dict[int, int]:
        return {
            s: -(-num_slots * weight // total_weight) for s, weight in shares.items()
        }

    streams = build_stream_lookup(
        spark, share=count_released_blocks(period), supply=block_counts
    )
    share = F.col("share")
    num_blocks = F.col("supply")
    quota = F.col("quota")
    if slots is None:
        first_missing = schedule.join(streams, "stream").where(
            F.col("turn") == num_blocks % share
        )
        slots = (
            first_missing.agg(F.min(_block_slot(num_blocks, share, period))).first()[0]
            or 0
        )

    rows = rows.join(streams, "stream")
    rows = with_offset(
        rows, ["stream"], ["draw", "id", "size"], F.col("size"), "before"
    )
    # The quota is an upper bound (a source's share of slots, rounded up); the last filter is exact.
    rows = rows.join(
        build_stream_lookup(spark, quota=count_released_blocks(slots)), "stream"
    )
    first_block = _integer_divide(F.col("before"), F.lit(block_size))
    scheduled = (
        rows.where(first_block < quota)
        .withColumn("block", F.explode(F.sequence(first_block, quota - 1, num_blocks)))
        .withColumn("turn", F.col("block") % share)
        .join(schedule, ["stream", "turn"])
        .withColumn("slot", _block_slot(F.col("block"), share, period))
        .withColumn("offset", F.col("before") % block_size)
        .withColumn("epoch", _integer_divide(F.col("block"), num_blocks))
    )
    return unwrap_rows(
        scheduled.where(F.col("slot") < slots), "slot", "offset", "epoch"
    )


def capped_weights(
    docs: DataFrame,
    cap: float = 2.0,
    size: str | None = None,
    source_col: str = "source",
) -> dict[str | None, int]:
    """Weight each source by its size, capped at `cap` times the mean source size.

    The weights are exact sizes, so a source below the cap is included in full. Every source,
    however small, counts toward the mean and has its own weight; the null source's key is None.
    """
    sizes, metrics = materialize_with_metrics(
        docs.groupBy(F.col(source_col).cast("string").alias("name")).agg(
            F.sum(_size(size)).alias("n")
        ),
        corpus=F.sum("n"),
        sources=F.count("*"),
    )
    if not metrics["corpus"]:
        return {}
    max_weight = math.ceil(
        min(cap * metrics["corpus"] / metrics["sources"], metrics["corpus"])
    )
    return dict(sizes.select("name", F.least("n", F.lit(max_weight))).collect())


def integer_weights(weights: Mapping[int, float]) -> dict[int, int]:
    """Convert the positive weights to coprime integers in exactly the same proportions."""
    fractions = {
        key: Fraction(str(weight)) for key, weight in weights.items() if weight > 0
    }
    total = sum(fractions.values())
    period = math.lcm(*((weight / total).denominator for weight in fractions.values()))
    return {key: int(weight / total * period) for key, weight in fractions.items()}


def _size(size: str | None) -> Column:
    return F.greatest(F.col(size).cast("long"), F.lit(1)) if size else F.lit(1)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _block_slot(block: Column, share: Column, period: int) -> Column:
    return _integer_divide(block, share) * period + F.col("phase")
