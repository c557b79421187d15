"""Pivot readings from long to wide format, flagging duplicates that make the result ambiguous."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def code_bit(code: Column, codes: Sequence[str]) -> Column:
    """Return the bit flag for `code` among at most 63 `codes`, or 0 if it is not listed."""
    bit = F.when(code == codes[0], 1)
    for index, name in enumerate(codes[1:], start=1):
        bit = bit.when(code == name, 1 << index)
    return bit.otherwise(0)


def pivot(
    long_df: DataFrame,
    entity_col: str,
    time_col: str,
    code_col: str,
    value_col: str,
    codes: Sequence[str],
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one row per entity and time, with a lowercase double column for each of `codes`.

    The output `codes` column is a bitmask of the codes present. `repeated` flags rows where any
    code, listed or not, has duplicate readings, which makes the row's values unreliable.
    Each attribute takes its first non-null value in code order.

    Readings are partially aggregated before the first shuffle, which is keyed by entity and time,
    so even a heavily skewed entity is spread across all tasks. The output size per entity is
    bounded by the number of distinct timestamps.
    """
    pivot_cols = [name.lower() for name in codes]
    bit = F.col("_bit")
    tagged_df = long_df.withColumn("_bit", code_bit(F.col(code_col), codes))
    partial_df = tagged_df.groupBy(
        entity_col,
        time_col,
        F.when(bit == 0, F.col(code_col)).alias("_unlisted"),
        *attributes,
    ).agg(
        *(
            F.max(F.when(bit == 1 << index, F.col(value_col).cast("double"))).alias(
                name
            )
            for index, name in enumerate(pivot_cols)
        ),
        F.bit_or(bit).alias("codes"),
        F.count("*").alias("_readings"),
    )

    if not attributes:
        # The partial aggregate is already as small as the result, so the final aggregate can use
        # the partitioning that downstream steps need. This does not hold with attributes, where an
        # entity has a partial row for each of its locations.
        partial_df = partial_df.repartition(entity_col)
    present_codes = (F.when(F.col(name.lower()).isNotNull(), name) for name in codes)
    first_code = F.col("_first_code")
    num_unlisted = (
        F.size(F.collect_set("_unlisted")) if attributes else F.count("_unlisted")
    )
    return (
        partial_df.withColumn("_first_code", F.least("_unlisted", *present_codes))
        .groupBy(entity_col, time_col)
        .agg(
            *(F.max(name).alias(name) for name in pivot_cols),
            *(
                F.min_by(a, F.when(F.col(a).isNotNull(), first_code)).alias(a)
                for a in attributes
            ),
            F.bit_or("codes").alias("codes"),
            (F.sum("_readings") > F.bit_count(F.bit_or("codes")) + num_unlisted).alias(
                "repeated"
            ),
        )
    )
