"""Historical features, built by resampling each city's time series to a gap-free hourly grid."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.functions.calendar import calendar_columns, cyclical_encode, weekday_code
from raincheck.functions.clock import plus_hours
from raincheck.functions.labels import TRAINING_NOISE, DelayLabel
from raincheck.operators.grid import LAGS, GridNeighbors
from raincheck.plans.measures import (
    CITY_GRID,
    quality_aggregates,
    aggregate_observed_hours,
    filter_valid_cities,
    pivot_readings,
)
from raincheck.schemas import FEATURES
from raincheck.weather import KNOWN_CODES, LABEL, LAG_FEATURES, MODEL_MEASURES

LAGGED_COLUMNS = ("pty", LABEL)
CONTINUOUS_COLUMNS = tuple(name for name in MODEL_MEASURES if name != "pty")


@dataclass(frozen=True)
class FeatureOptions:
    """Feature generation options. The defaults are compatible with existing feature tables.

    label: how the delay is derived from the measures.
    required_codes: cities missing any of these codes are dropped.
    interpolate: fill gaps in a measure by linear interpolation; if false, backward-fill them.
    grid_calendar: take day and hour from the grid. If false, a gap's hour is interpolated like a
        measure and its date is backward-filled, so 23:00 between 22:00 and 01:00 becomes hour 15.
    fixed_weekdays: encode weekdays against all seven names. If false, use only those present in
        the city's rows, so a day's code depends on how much history there is.
    """

    label: DelayLabel = DelayLabel()
    required_codes: tuple[str, ...] = KNOWN_CODES
    interpolate: bool = True
    grid_calendar: bool = False
    fixed_weekdays: bool = False


# Use for new tables, so the backfill and the hourly job produce identical calendar features.
CONSISTENT_OPTIONS = FeatureOptions(
    label=DelayLabel(noise=TRAINING_NOISE), grid_calendar=True, fixed_weekdays=True
)


def with_label(wide_df: DataFrame, label: DelayLabel) -> DataFrame:
    """Add the label column. Call before imputation so the rules apply only to observed values."""
    return wide_df.withColumn(LABEL, label.hours("city", "observed_at"))


def build_history_features(
    wide_df: DataFrame, options: FeatureOptions = FeatureOptions()
) -> DataFrame:
    """Build feature rows for every hour from each valid city's first reading to its last.

    `wide_df` comes from `pivot_readings`. Imputation looks ahead, and the first rows' lags are
    padded with their own values; `build_past_only_features` avoids both.
    """
    hourly_df = CITY_GRID.first_per_hour(
        with_label(wide_df, options.label),
        "observed_at",
        (*MODEL_MEASURES, LABEL),
        *quality_aggregates(),
    )
    hourly_df = filter_valid_cities(hourly_df, options.required_codes).withColumns(
        {
            "hour": F.hour("timestamp").cast("double"),
            "date": F.col("timestamp").cast("date"),
        }
    )

    dates = [F.col("date")]
    if options.grid_calendar:
        next_date = F.lead("date").over(CITY_GRID.ordered)
        dates += [
            F.when(day <= next_date, day)
            for day in (F.col("date") + n for n in range(1, 7))
        ]
    grid_df = CITY_GRID.densify(
        hourly_df,
        (*CONTINUOUS_COLUMNS, "hour", "date"),
        LAGGED_COLUMNS,
        usual_pty=CITY_GRID.mode("pty"),
        weekdays=CITY_GRID.codes_held(*map(weekday_code, dates)),
    )

    def impute(name: str, neighbors: GridNeighbors) -> Column:
        if name == "pty":
            return F.coalesce(neighbors.observed, "usual_pty")
        return (
            neighbors.interpolated
            if options.interpolate or name == LABEL
            else neighbors.upcoming
        )

    feature_cols = {
        name: impute(name, CITY_GRID.around(name))
        for name in (*CONTINUOUS_COLUMNS, *LAGGED_COLUMNS)
    }
    for name, lag in product(LAGGED_COLUMNS, LAGS):
        neighbors = CITY_GRID.earlier(name, F.least(F.lit(lag), "hour_no"))
        feature_cols[f"{name}_lag{lag}"] = F.when(
            F.col("last_hour_no") >= lag, impute(name, neighbors)
        )
    if options.grid_calendar:
        feature_cols.update(hour=F.hour("timestamp"), date=F.to_date("timestamp"))
    else:
        hour_neighbors, date_neighbors = map(CITY_GRID.around, ("hour", "date"))
        feature_cols.update(
            hour=hour_neighbors.interpolated, date=date_neighbors.upcoming
        )

    calendar_features = calendar_columns(F.col("date"))
    calendar_features["sin_hour"], calendar_features["cos_hour"] = cyclical_encode(
        F.col("hour"), 24
    )
    calendar_features["hour"] = F.floor(F.col("hour") + 0.5)
    if not options.fixed_weekdays:
        weekday = calendar_features["day_of_week_encoded"]
        calendar_features["day_of_week_encoded"] = CITY_GRID.ordinal(
            weekday, F.col("weekdays")
        )
    return FEATURES.conform(
        grid_df.withColumns(feature_cols).withColumns(calendar_features)
    )


def backfill_features(
    readings: DataFrame, options: FeatureOptions = FeatureOptions()
) -> DataFrame:
    """Pivot the star schema's readings and pass them to `build_history_features`."""
    return build_history_features(pivot_readings(readings), options)


def build_past_only_features(
    readings: DataFrame, label: DelayLabel = DelayLabel()
) -> DataFrame:
    """Build hourly measures, labels and lags without look-ahead leakage.

    Gaps are forward-filled and the first rows' lags stay null, so an error measured on these
    rows is achievable by a live forecast.
    """
    df = CITY_GRID.densify(aggregate_observed_hours(readings), lagged=MODEL_MEASURES)
    # Label rules reference measures by column name, so overwrite those columns for each lag.
    for lag in (*LAGS, 0):
        lagged_measures = {
            name: CITY_GRID.earlier(name, lag).carried for name in MODEL_MEASURES
        }
        df = df.withColumns(
            {**lagged_measures, "then": plus_hours(F.col("timestamp"), -lag)}
        )
        delay = F.when(F.col("hour_no") >= lag, label.hours("city", "then"))
        suffix = f"_lag{lag}" if lag else ""
        df = df.withColumns({f"pty{suffix}": F.col("pty"), f"{LABEL}{suffix}": delay})
    is_observed = F.col("times").isNotNull().alias("observed")
    return df.select(
        "city", "timestamp", is_observed, *MODEL_MEASURES, *LAG_FEATURES, LABEL
    )
