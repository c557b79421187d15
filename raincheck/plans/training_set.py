"""Build training and test datasets from feature rows."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.functions.numeric import all_finite, rmse
from raincheck.operators.series import OrderedSeries, aggregate_over_key, running_sum
from raincheck.runtime.session import estimate_task_count
from raincheck.weather import LABEL, LOG_LABEL, PREDICTORS

TRAIN, TEST = "train", "test"
TEST_FRACTION = Fraction(1, 5)


def is_complete() -> Column:
    """True if all predictors and the label are finite and the label is not negative."""
    return all_finite((*PREDICTORS, LABEL)) & (F.col(LABEL) >= 0)


def in_split(name: str) -> Column:
    return F.col("split") == name


def build_design_matrix(features: DataFrame) -> DataFrame:
    """Return the predictor array (in model order) and log1p label for each complete row."""
    return features.where(is_complete()).select(
        "timestamp",
        "city",
        F.array(*PREDICTORS).alias("features"),
        F.log1p(LABEL).alias(LOG_LABEL),
    )


def split_by_time(
    features: DataFrame,
    test_fraction: Fraction = TEST_FRACTION,
    tasks: int | None = None,
) -> DataFrame:
    """Split each city's complete rows chronologically into training and test sets.

    The latest `test_fraction` of rows, rounded up, form the test set. A random split would leak
    labels through the lag features of neighbouring rows. Adds `split`, `row_no`, `city_rows`
    and `train_until` (the city's last training timestamp).
    """
    one = F.lit(1)
    later_rows = F.col("city_rows") - F.col("row_no")
    is_test = (
        later_rows * test_fraction.denominator
        < F.col("city_rows") * test_fraction.numerator
    )
    complete_df = features.where(is_complete())
    return (
        OrderedSeries.of(
            complete_df,
            ["city"],
            ["timestamp"],
            census=features.select("city"),
            tasks=tasks,
        )
        .scan(row_no=running_sum(one), city_rows=aggregate_over_key(F.sum, one))
        .with_columns(split=F.when(is_test, TEST).otherwise(TRAIN))
        .scan(
            train_until=aggregate_over_key(
                F.max, F.when(in_split(TRAIN), F.col("timestamp"))
            )
        )
        .rows
    )


def split_summary_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for split sizes, the training time range and `baseline_rmse`.

    The baseline predicts the mean training label. Its MSE is the variance of the test labels
    plus the squared difference between the test and training means, so one pass is enough.
    """
    train_label, test_label = (
        F.when(in_split(name), F.col(LABEL)) for name in (TRAIN, TEST)
    )
    train_timestamp = F.when(in_split(TRAIN), F.col("timestamp"))
    bias = F.avg(test_label) - F.avg(train_label)
    return {
        "train_rows": F.count(train_label),
        "test_rows": F.count(test_label),
        "data_timestamp_min": F.min(train_timestamp),
        "data_timestamp_max": F.max(train_timestamp),
        "baseline_rmse": F.sqrt(F.var_pop(test_label) + bias * bias),
    }


def summarize_by_city(split_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute `split_summary_aggregates` and any `extra_aggs` per city."""
    aggs = {**split_summary_aggregates(), **extra_aggs}
    return split_df.groupBy("city").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )


def compute_baseline_errors(split_df: DataFrame) -> DataFrame:
    """Compute each city's test RMSE for the persistence (lag-1) and training-mean baselines."""
    persistence_rmse = rmse(
        F.when(in_split(TEST), F.col(f"{LABEL}_lag1")), F.col(LABEL)
    )
    summary_df = summarize_by_city(split_df, persistence_rmse=persistence_rmse)
    return summary_df.withColumn("mean_rmse", F.col("baseline_rmse")).drop(
        "baseline_rmse"
    )


def drift(features: DataFrame) -> DataFrame:
    """Compute the exact train/test Kolmogorov-Smirnov distance per city and feature.

    Each value adds a signed increment to the difference between the two empirical CDFs. The
    increments are scaled to integers, so their running sum has no rounding error.
    """
    columns = [*PREDICTORS, LABEL]
    tasks = estimate_task_count(features.sparkSession, features.count() * len(columns))
    test_rows = F.ceil(
        F.col("city_rows") * TEST_FRACTION.numerator / TEST_FRACTION.denominator
    )
    increment = F.when(in_split(TRAIN), F.col("test_rows")).otherwise(
        -F.col("train_rows")
    )
    count_columns = ("train_rows", "test_rows")
    increments_df = (
        split_by_time(features, tasks=tasks)
        .withColumns(
            {"train_rows": F.col("city_rows") - test_rows, "test_rows": test_rows}
        )
        .where(F.col("train_rows") > 0)
        .select(
            "city",
            "split",
            *count_columns,
            F.posexplode(F.array(*columns)).alias("place", "value"),
        )
        .groupBy("city", "place", "value", *count_columns)
        .agg(F.sum(increment.cast("double")).alias("step"))
    )
    series = OrderedSeries.of(
        increments_df, ["city", "place"], ["value"], features.select("city"), tasks
    )
    max_gap_df = (
        series.scan(gap=running_sum(F.col("step")))
        .rows.groupBy("city", "place", *count_columns)
        .agg(F.max(F.abs("gap")).alias("gap"))
    )
    scale = F.col("train_rows").cast("double") * F.col("test_rows")
    feature_name = F.lit(columns)[F.col("place")]
    return max_gap_df.select(
        "city",
        feature_name.alias("feature"),
        *count_columns,
        (F.col("gap") / scale).alias("distance"),
    )
