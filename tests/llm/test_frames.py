"""Tests for the shared DataFrame helpers on skewed data, where one key has a third of the rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from raincheck.llm import frames


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in a session with AQE and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session.range(9000).withColumn("key", F.expr("IF(id % 3 = 0, -1, id div 4)"))


def max_rows_per_task(rows) -> int:
    return max(Counter(row.task for row in rows).values())


def test_skew_aware_join_distributes_hot_key_and_preserves_rows(rows, monkeypatch):
    monkeypatch.setattr(frames, "HOT_KEYS", 2)
    lookup_df = rows.where("key != 5").groupBy("key").count()
    joined_df = frames.skew_aware_left_join(
        rows, lookup_df, "key", "count", F.col("id")
    )
    result_rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    expected_counts = {**Counter(row.key for row in result_rows), 5: None}
    assert len(result_rows) == 9000 and all(
        row["count"] == expected_counts[row.key] for row in result_rows
    )
    assert max_rows_per_task(result_rows) < 500


def test_with_offset_computes_running_totals_and_distributes_hot_key(rows):
    hashed_df = rows.withColumn("draw", F.xxhash64("id"))
    offsets_df = frames.with_offset(
        hashed_df, ["key"], ["draw"], F.col("id") % 5, "before"
    )
    result_rows = offsets_df.withColumn("task", F.spark_partition_id()).collect()
    running_totals = Counter()
    for row in sorted(result_rows, key=lambda row: row.draw):
        assert row.before == running_totals[row.key]
        running_totals[row.key] += row.id % 5
    assert len(result_rows) == 9000 and max_rows_per_task(result_rows) < 800


def test_bloom_filter_has_no_false_negatives_even_when_undersized(rows, monkeypatch):
    keys_df = rows.where("id % 10 = 0")
    assert 900 <= frames.bloom_prefilter(rows, keys_df, "id", 900).count() < 1000
    monkeypatch.setattr(frames, "MAX_FILTER_WORDS", 20)
    assert keys_df.exceptAll(frames.bloom_prefilter(rows, keys_df, "id", 900)).isEmpty()


@pytest.mark.parametrize("filter_words, fewest_unmoved", [(1 << 22, 4700), (1, 0)])
def test_deduplication_limits_shuffle_and_is_exact_with_saturated_filter(
    rows, monkeypatch, filter_words, fewest_unmoved
):
    monkeypatch.setattr(frames, "MAX_FILTER_WORDS", filter_words)
    value_col = F.expr("IF(id % 3 = 0, -1, id)").alias("value")
    keep_keys_df = rows.select(value_col).where("value % 5 != 0").distinct()
    duplicate_keys_df = (
        rows.select(value_col).where("value % 5 = 0 OR value = -1").distinct()
    )
    input_df = rows.select(value_col, F.spark_partition_id().alias("home"))
    deduplicated_df = frames.deduplicate_by_keys(
        input_df, keep_keys_df, duplicate_keys_df, value=F.col("value")
    )
    result_rows = deduplicated_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.value for row in result_rows) == [
        -1,
        *(n for n in range(9000) if n % 3 and n % 5),
    ]
    assert sum(row.task == row.home for row in result_rows) >= fewest_unmoved


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(rows):
    sample_df, repartitioned_sample_df = (
        frames.bounded_sample(df, "id", 100, 9000) for df in (rows, rows.repartition(3))
    )
    assert (
        sample_df.count() == 100
        and sample_df.collect() == repartitioned_sample_df.collect()
    )
