"""Standalone queries for the intermediate transformations from readings to features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raincheck.functions.labels import TRAINING_NOISE, DelayLabel
from raincheck.plans import measures, quality
from raincheck.queries.inputs import readings
from raincheck.schemas import HOLIDAYS
from raincheck.sources.dataset import read_table
from raincheck.weather import LABEL


def rejected_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cities excluded from feature generation, with their rejection reasons."""
    return quality.rejected_cities(readings(spark, folder))


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ranges of missing hours that need imputation, per grid cell and measure."""
    return quality.find_series_gaps(readings(spark, folder))


def pivot_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot readings to one row per city and observation time, with a column per measure."""
    return measures.pivot_measures(readings(spark, folder))


def resample_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each city's readings to a full hourly grid without filling missing values."""
    return measures.resample_hourly(readings(spark, folder))


def interpolate_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate missing values of the continuous measures on the hourly grid."""
    return measures.interpolate_measures(readings(spark, folder))


def impute_rain_type(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing rain types on the hourly grid with each city's mode."""
    return measures.impute_rain_type(readings(spark, folder))


def delay_labels(
    spark: SparkSession, folder: str, label: DelayLabel = DelayLabel()
) -> DataFrame:
    """Return the delay label and the triggered rules for each city and observation time."""
    return measures.label_readings(readings(spark, folder), label).drop("base_delay")


def noisy_delay_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return delay labels before and after applying deterministic training noise."""
    labels = measures.label_readings(
        readings(spark, folder), DelayLabel(noise=TRAINING_NOISE)
    )
    return labels.select("city", "observed_at", "base_delay", LABEL)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Derive calendar features from each city's hourly grid, using a fixed weekday encoding."""
    return measures.build_calendar_grid(
        readings(spark, folder), read_table(spark, folder, HOLIDAYS)
    )


def lag_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each grid cell's hourly values with lags of exactly one and two hours."""
    return measures.build_lagged_measures(readings(spark, folder))
