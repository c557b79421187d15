"""Feature engineering steps that reshape each city's readings into a wide time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincheck.functions.calendar import calendar_columns, text_to_binary_flag
from raincheck.functions.clock import hour_start
from raincheck.functions.labels import DelayLabel
from raincheck.operators.grid import HourlyGrid, explode_hours
from raincheck.operators.pivot import pivot
from raincheck.plans.dimensions import with_holiday_flag
from raincheck.weather import GRID_CELL_KEY, KNOWN_CODES, LABEL, MEASURE_COLUMNS

CITY_GRID = HourlyGrid("city")

# Rain type is categorical, so it cannot be interpolated.
CONTINUOUS_MEASURES = tuple(name for name in MEASURE_COLUMNS if name != "pty")


def pivot_readings(readings: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Pivot to one row per non-null city and observation time, with a column per known measure."""
    city_readings = readings.where(F.col("city").isNotNull())
    return pivot(
        city_readings,
        "city",
        "observed_at",
        "category_code",
        "measurement_value",
        KNOWN_CODES,
        attributes,
    )


def quality_aggregates() -> tuple[Column, Column]:
    """Return aggregates that roll up the `codes` bitmask and `repeated` flag of pivoted rows."""
    return F.bit_or("codes").alias("codes"), F.bool_or("repeated").alias("repeated")


def is_valid_group(
    codes: Column, has_duplicates: Column, required_codes: Sequence[str]
) -> Column:
    """Return true if a group has no duplicate readings and contains all `required_codes`."""
    required_mask = sum(1 << KNOWN_CODES.index(code) for code in set(required_codes))
    return ~has_duplicates & (codes.bitwiseAND(required_mask) == required_mask)


def filter_valid_cities(df: DataFrame, required_codes: Sequence[str] = ()) -> DataFrame:
    """Drop cities that have a duplicate (time, code) pair or never report a required code."""
    city_window = Window.partitionBy("city")
    is_valid = is_valid_group(
        F.bit_or("codes").over(city_window),
        F.bool_or("repeated").over(city_window),
        required_codes,
    )
    return (
        df.withColumn("_sound", is_valid)
        .where("_sound")
        .drop("_sound", "codes", "repeated")
    )


def pivot_measures(readings: DataFrame) -> DataFrame:
    """Pivot readings with their location attributes, excluding cities with duplicate readings."""
    attributes = (*GRID_CELL_KEY, "admin_district_code", "sub_address", "is_holiday")
    return filter_valid_cities(pivot_readings(readings, attributes))


def aggregate_observed_hours(readings: DataFrame) -> DataFrame:
    """Return each measure's first value and the timestamp count per city and observed hour."""
    timestamp_count = F.count("*").cast("int").alias("times")
    hourly_df = CITY_GRID.first_per_hour(
        pivot_readings(readings),
        "observed_at",
        MEASURE_COLUMNS,
        timestamp_count,
        *quality_aggregates(),
    )
    return filter_valid_cities(hourly_df)


def resample_hourly(readings: DataFrame) -> DataFrame:
    """Resample each city hourly, taking the first value per measure; `times` is 0 in gaps."""
    hourly_df = aggregate_observed_hours(readings)
    return CITY_GRID.densify(hourly_df).select(hourly_df.columns).fillna({"times": 0})


def interpolate_measures(readings: DataFrame) -> DataFrame:
    """Fill hourly gaps in each continuous measure by both linear interpolation and backward fill."""

    def build_fill_struct(name: str) -> Column:
        neighbors = CITY_GRID.around(name)
        fill_method = (
            F.when(F.col(name).isNotNull(), "observed")
            .when(neighbors.upcoming.isNull(), "carried")
            .when(neighbors.carried.isNull(), "backfilled")
            .otherwise("interpolated")
        )
        return F.struct(
            F.lit(name.upper()).alias("category_code"),
            neighbors.interpolated.alias("linear_value"),
            fill_method.alias("fill"),
            neighbors.upcoming.alias("next_value"),
        )

    return (
        CITY_GRID.densify(aggregate_observed_hours(readings), CONTINUOUS_MEASURES)
        .select(
            "city",
            "timestamp",
            F.inline(F.array(*map(build_fill_struct, CONTINUOUS_MEASURES))),
        )
        .where(F.col("linear_value").isNotNull())
    )


def impute_rain_type(readings: DataFrame) -> DataFrame:
    """Return the rain type on the hourly grid, imputing missing values with the city's mode."""
    return (
        CITY_GRID.densify(
            aggregate_observed_hours(readings), city_mode=CITY_GRID.mode("pty")
        )
        .where(F.col("city_mode").isNotNull())
        .select(
            "city",
            "timestamp",
            F.coalesce("pty", "city_mode").alias("pty"),
            F.col("pty").isNull().alias("imputed"),
            "city_mode",
        )
    )


def label_readings(readings: DataFrame, label: DelayLabel = DelayLabel()) -> DataFrame:
    """Compute the rule flags, the base delay before noise and the label per city and time."""
    return filter_valid_cities(pivot_readings(readings)).select(
        "city",
        "observed_at",
        *(rule.fires().alias(rule.name) for rule in label.rules),
        label.base().alias("base_delay"),
        label.hours("city", "observed_at").alias(LABEL),
    )


def build_calendar_grid(readings: DataFrame, holidays: DataFrame) -> DataFrame:
    """Derive calendar features from the timestamp of every hour in each city's time range."""
    time_ranges = (
        readings.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            hour_start(F.min("observed_at")).alias("first"),
            F.max("observed_at").alias("last"),
        )
    )
    hourly_df = explode_hours(time_ranges, F.col("first"), F.col("last"), "timestamp")
    grid = with_holiday_flag(hourly_df, holidays, "timestamp")
    calendar = calendar_columns(F.col("timestamp"))
    weekday = calendar.pop("day_of_week_encoded")
    return grid.select(
        "city",
        "timestamp",
        *(value.alias(name) for name, value in calendar.items()),
        text_to_binary_flag(F.col("is_holiday")).alias("is_holiday"),
        weekday.alias("day_of_week_encoded"),
    )


def build_lagged_measures(readings: DataFrame) -> DataFrame:
    """Return the first value per cell, code and observed hour, with its 1- and 2-hour lags."""
    series = HourlyGrid(*GRID_CELL_KEY, "category_code")
    value = F.col("measurement_value")
    # Encode (minute, value) as a single numeric sort key so that this stays a hash aggregate.
    sort_key = F.minute("observed_at") * 1e9 + value.cast("double")
    hourly_df = readings.groupBy(
        *series.key, hour_start(F.col("observed_at")).alias("timestamp")
    ).agg(F.min_by(value, sort_key).alias("hour_value"))
    return hourly_df.withColumns(
        {f"lag{n}": series.hours_ago("hour_value", n) for n in (1, 2)}
    )
