"""Inspection, auditing and repair of stored feature tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincheck.functions.clock import hour_start, hours_between, plus_hours
from raincheck.functions.numeric import is_finite, nan_as_null
from raincheck.operators.keys import last_per_key
from raincheck.operators.series import OrderedSeries, next_non_null
from raincheck.plans.training_set import is_complete
from raincheck.weather import FEATURE_VALUE_COLUMNS, LABEL

# Absolute tolerance for floating-point comparisons.
TOLERANCE = 1e-6


def get_latest_rows(features: DataFrame) -> DataFrame:
    """Return each city's latest row and its lag in whole hours behind the table's latest row."""
    max_timestamp = features.agg(F.max("timestamp")).scalar()
    latest_df = nan_as_null(last_per_key(features, ["city"], "timestamp"))
    return latest_df.withColumn(
        "hours_behind", hours_between(F.col("timestamp"), max_timestamp)
    )


def get_earliest_rows(features: DataFrame, limit: int = 5) -> DataFrame:
    """Return each city's earliest rows. Each task applies `limit` per city before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("city").orderBy("timestamp"))
    return nan_as_null(
        features.withColumn("row_no", row_number).where(F.col("row_no") <= limit)
    )


def fill_backward(features: DataFrame) -> DataFrame:
    """Backward-fill nulls and NaNs within each city; `filled` counts the values filled per row."""
    series = OrderedSeries.of(nan_as_null(features), ["city"], ["timestamp"])
    df = series.scan(
        **{f"next_{c}": next_non_null(F.col(c)) for c in FEATURE_VALUE_COLUMNS}
    ).rows
    fill_flags = (
        f"int({c} IS NULL AND next_{c} IS NOT NULL)" for c in FEATURE_VALUE_COLUMNS
    )
    return df.selectExpr(
        "timestamp",
        "city",
        *(f"coalesce({c}, next_{c}) AS {c}" for c in FEATURE_VALUE_COLUMNS),
        f"{' + '.join(fill_flags)} AS filled",
    )


def audit_features(features: DataFrame) -> DataFrame:
    """Report each city's time range, missing hours, incomplete rows and lag/label mismatches.

    A lag feature should equal the label of the earlier hour it refers to. Lags and labels are
    aligned by grouping on city and that hour, which avoids sorting a whole city in one task.
    """

    def finite_or_null(name: str) -> Column:
        return F.when(is_finite(F.col(name)), F.col(name))

    lag_hours = F.col("hours_back")
    timestamp = F.col("timestamp")
    labels_by_lag = F.array(
        finite_or_null(LABEL),
        finite_or_null(f"{LABEL}_lag1"),
        finite_or_null(f"{LABEL}_lag2"),
    )
    aligned_df = (
        features.withColumn("complete", is_complete())
        .select(
            "city",
            "timestamp",
            "complete",
            F.posexplode(labels_by_lag).alias("hours_back", "claim"),
        )
        .groupBy("city", plus_hours(timestamp, -lag_hours).alias("timestamp"))
        .agg(
            F.max(F.when(lag_hours == 0, F.col("complete"))).alias("complete"),
            *(
                F.max(F.when(lag_hours == n, F.col("claim"))).alias(f"claim{n}")
                for n in range(3)
            ),
        )
        .where(F.col("complete").isNotNull())
    )
    hour = hour_start(timestamp)
    expected_hours = hours_between(F.min(hour), F.max(hour)) + 1
    lag_mismatches = {
        n: F.abs(F.col(f"claim{n}") - F.col("claim0")) > TOLERANCE for n in (1, 2)
    }
    return aligned_df.groupBy("city").agg(
        F.count("*").alias("row_count"),
        F.min(timestamp).alias("first_timestamp"),
        F.max(timestamp).alias("last_timestamp"),
        (expected_hours - F.count_distinct(hour)).alias("skipped_hours"),
        F.count_if(~F.col("complete")).alias("incomplete_rows"),
        *(
            F.count_if(condition).alias(f"lag{n}_mismatches")
            for n, condition in lag_mismatches.items()
        ),
    )


def compare_features(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Summarize differences per city and feature for the rows present in both feature tables."""

    def pack_features(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "timestamp", "city", F.array(*FEATURE_VALUE_COLUMNS).alias(name)
        )

    joined_df = pack_features(left_df, "lefts").join(
        pack_features(right_df, "rights"), ["timestamp", "city"]
    )
    exploded_df = joined_df.select(
        "city", "rights", F.posexplode("lefts").alias("place", "left")
    )
    left_value = F.col("left")
    right_value = F.col("rights")[F.col("place")]
    difference = F.when(
        F.abs(left_value - right_value) > TOLERANCE, F.abs(left_value - right_value)
    )
    counts_df = exploded_df.groupBy("city", "place").agg(
        F.count("*").alias("pairs"),
        F.count_if(left_value.isNull() != right_value.isNull()).alias("one_null"),
        F.count(difference).alias("differing"),
        F.zeroifnull(F.max(difference)).alias("max_difference"),
    )
    feature_name = F.lit(list(FEATURE_VALUE_COLUMNS))[F.col("place")]
    return counts_df.withColumn("place", feature_name).withColumnRenamed(
        "place", "feature"
    )
