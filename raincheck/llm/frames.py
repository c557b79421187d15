"""Skew-tolerant DataFrame transformations shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincheck.runtime.scratch import materialize_with_metrics
from raincheck.runtime.session import get_shuffle_partitions

HOT_KEYS = 4096
LAST_RANK = 2**63 - 1
MAX_FILTER_WORDS = 1 << 22


def utf8_bytes(text: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def null_safe_id_key(identifier: str) -> Column:
    """Wrap an integer id in a non-null sort and join key that orders null ids last."""
    id_value = F.col(identifier).cast("long")
    return F.struct(id_value.isNull().alias("missing"), id_value.alias("id"))


def wrap_rows(rows: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `helper_cols` without name collisions."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in helper_cols.items())
    )


def unwrap_rows(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `extra_cols`, which replace fields of the same name."""
    original_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *(F.col("row").getField(name).alias(name) for name in original_cols),
        *extra_cols,
    )


def deduplicate_by_keys(
    rows: DataFrame, keys_to_keep: DataFrame, duplicate_keys: DataFrame, **keys: Column
) -> DataFrame:
    """Keep one row for each combination of `keys` in `keys_to_keep`, matched by column name.

    `duplicate_keys` has one of the key columns and must contain every value that has rows to drop.
    Only rows that may match those values are shuffled, once, after map-side deduplication.
    """
    key_cols, (key,) = list(keys), duplicate_keys.columns
    duplicate_keys, metrics = materialize_with_metrics(
        duplicate_keys, count=F.count("*")
    )
    # With a semi join, Spark would recompute the key for each reference in the Bloom filter.
    flagged = wrap_rows(rows, **keys).join(
        *_build_bloom_filter(duplicate_keys, key, metrics["count"]), "left"
    )
    candidates = flagged.where(F.col("_bits").isNotNull()).dropDuplicates(key_cols)
    deduplicated = candidates.join(keys_to_keep, key_cols, "left_semi")
    return unwrap_rows(flagged.where(F.col("_bits").isNull()).unionByName(deduplicated))


def skew_aware_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, size: str, salt: Column
) -> DataFrame:
    """Left-join a narrow, materialized `lookup` that is unique on `key`, with row counts in `size`.

    The `HOT_KEYS` most frequent keys use a broadcast join, and their rows are distributed by
    `salt`. Keys joined in a single task are smaller than all of those hot keys. The full lookup is
    never broadcast because it takes many times its on-disk size in driver memory.
    """
    value_cols = [name for name in lookup.columns if name != key]
    hot_lookup = (
        lookup.where(F.col(size) > 1).orderBy(F.desc(size), key).limit(HOT_KEYS)
    )
    hot_lookup = hot_lookup.select(key, F.struct(*value_cols).alias("_hot"))
    cold_lookup = lookup.select(
        key, F.xxhash64(key).alias("_route"), F.struct(*value_cols).alias("_cold")
    )
    shuffle_key = F.when(F.col("_hot").isNull(), F.xxhash64(key)).otherwise(
        F.xxhash64(salt)
    )
    return (
        rows.join(F.broadcast(hot_lookup), key, "left")
        .withColumn("_route", shuffle_key)
        .join(cold_lookup.hint("merge"), ["_route", key], "left")
        .select(
            *rows.columns,
            *(F.coalesce("_hot", "_cold")[name].alias(name) for name in value_cols),
        )
    )


def bloom_prefilter(
    rows: DataFrame, filter_keys: DataFrame, key: str, count: int
) -> DataFrame:
    """Keep rows whose `key` is in `filter_keys`, plus false positives, without shuffling `rows`.

    Broadcasts a Bloom filter sized for `count` keys and capped at `MAX_FILTER_WORDS` longs.
    Exceeding its capacity only increases the false positive rate.
    """
    return rows.join(*_build_bloom_filter(filter_keys, key, count), "left_semi")


def _build_bloom_filter(
    filter_keys: DataFrame, key: str, count: int
) -> tuple[DataFrame, Column]:
    """Return the broadcast Bloom filter words and the join condition that tests membership."""
    num_words = min(count // 4 + 1, MAX_FILTER_WORDS)
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 24), F.lit(num_words))
    bit_positions = (
        f"int(shiftright(xxhash64({key}), {shift}) & 63)" for shift in range(0, 24, 6)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    filter_words = filter_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return F.broadcast(filter_words), might_contain


def with_offset(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    size: Column,
    name: str,
) -> DataFrame:
    """Add the cumulative `size` of preceding rows with the same non-null `keys` as column `name`.

    The first of `order_cols` must be a 64-bit hash. Its leading bits split each key into about one
    range per shuffle partition, so only a key's range totals are gathered in a single task.
    """
    range_bits = max(1, (get_shuffle_partitions(rows.sparkSession) - 1).bit_length())
    ranged = rows.withColumns(
        {"_range": F.shiftright(order_cols[0], 64 - range_bits), "_size": size}
    )

    def exclusive_prefix_sum(window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_size").over(running_window) - F.col("_size")

    range_offsets = (
        ranged.groupBy(*keys, "_range")
        .agg(F.sum("_size").alias("_size"))
        .withColumn(
            "_start", exclusive_prefix_sum(Window.partitionBy(*keys).orderBy("_range"))
        )
        .drop("_size")
    )
    local_offset = exclusive_prefix_sum(
        Window.partitionBy(*keys, "_range").orderBy(*order_cols)
    )
    joined = ranged.join(range_offsets, [*keys, "_range"])
    return joined.select(*rows.columns, (F.col("_start") + local_offset).alias(name))


def bounded_sample(rows: DataFrame, key: str, limit: int, total: int) -> DataFrame:
    """Deterministically sample at most `limit` of `total` rows by hashing their unique `key`.

    Most rows are filtered out first to reduce the input to the task that applies the limit.
    """
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(max(total, 1)))
    return (
        rows.where(hash_bucket < 2 * limit + 64).orderBy(hash_bucket, key).limit(limit)
    )
