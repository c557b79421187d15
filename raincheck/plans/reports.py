"""Summary reports on the weather data in the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.weather import GRID_CELL_KEY


def build_weather_rollup(readings: DataFrame) -> DataFrame:
    """Roll up each measure's count, cell count, min, max and mean by city-day, city and overall.

    Readings are pre-aggregated by cell and day, so the three grouping sets expand only those rows.
    """
    group_columns = ("category_code", "city", "base_date")
    daily_cell_stats = readings.groupBy(*group_columns, *GRID_CELL_KEY).agg(
        F.count("*").alias("n"),
        F.min("measurement_value").alias("low"),
        F.max("measurement_value").alias("high"),
        F.sum("measurement_value").alias("total"),
    )
    grain = (
        F.when(F.grouping("city") == 1, "all")
        .when(F.grouping("base_date") == 1, "city")
        .otherwise("city_day")
    )
    aggregates = {
        "readings": F.sum("n"),
        "cells": F.count_distinct(*GRID_CELL_KEY),
        "min_value": F.min("low"),
        "max_value": F.max("high"),
        "mean_value": F.sum("total").cast("double") / F.sum("n"),
    }
    return (
        daily_cell_stats.groupingSets(
            [group_columns, group_columns[:2], group_columns[:1]], *group_columns
        )
        .agg(
            grain.alias("grain"),
            *(value.alias(name) for name, value in aggregates.items()),
        )
        .select("grain", *group_columns, *aggregates)
    )


def estimate_measure_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate daily quantiles per measure from mergeable sketches (rank error 1 / `accuracy`)."""
    probabilities = [percent / 100 for percent in percentiles]
    daily_quantiles = readings.groupBy("category_code", "base_date").agg(
        F.count("*").alias("readings"),
        F.percentile_approx("measurement_value", probabilities, accuracy).alias(
            "quantiles"
        ),
    )
    exploded_df = daily_quantiles.select(
        "*", F.posexplode("quantiles").alias("place", "quantile_value")
    )
    percent = F.lit(list(percentiles))[F.col("place")].alias("percent")
    return exploded_df.select(
        "category_code", "base_date", percent, "readings", "quantile_value"
    )
