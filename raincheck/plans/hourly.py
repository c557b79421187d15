"""Features for the hourly job: each city's latest row, from a window of three hourly slots.

The result for a run hour equals the last row of `build_history_features` on that window alone.
Because a window has only three slots, a single aggregation computes that row for any number of
run hours without building a grid.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.functions.calendar import calendar_columns, weekday_code
from raincheck.functions.clock import hour_start, plus_hours, wall_clock
from raincheck.operators.keys import first_per_key
from raincheck.plans.features import CONTINUOUS_COLUMNS, FeatureOptions, with_label
from raincheck.plans.measures import quality_aggregates, is_valid_group, pivot_readings
from raincheck.plans.star import StarSchema
from raincheck.schemas import FEATURES
from raincheck.weather import LABEL, LOOKBACK_HOURS

RUN_FEATURES = FEATURES.with_columns("run_hour TIMESTAMP_NTZ")

# A slot's offset (the `age` column) is the number of hours from its start to the run hour.
_LOOKBACK_OFFSETS = range(LOOKBACK_HOURS + 1)


def build_run_windows(
    wide_df: DataFrame, options: FeatureOptions = FeatureOptions()
) -> DataFrame:
    """Aggregate readings per city and `run_hour` over an inclusive two-hour lookback window."""
    age, minute = F.col("age"), F.col("minute")
    # The window ends at the run hour, so that slot includes only readings taken on the hour.
    ages = F.sequence((minute > 0).cast("int"), F.lit(LOOKBACK_HOURS))
    exploded_df = (
        with_label(wide_df, options.label)
        .withColumns(
            {
                "slot": hour_start(F.col("observed_at")),
                "minute": F.minute("observed_at"),
            }
        )
        .withColumn("age", F.explode(ages))
    )

    def get_first_value(column: str, condition: Column) -> Column:
        """Return the earliest non-null value matching `condition` in the latest slot with one."""
        return F.min_by(
            column, F.when(condition & F.col(column).isNotNull(), age * 60 + minute)
        )

    def get_latest_slot_value(column: str) -> Column:
        value = get_first_value(column, F.lit(True))
        in_last_slot = F.min(F.when(F.col(column).isNotNull(), age)) == F.min(age)
        return value if options.interpolate else F.when(in_last_slot, value)

    return exploded_df.groupBy(
        "city", plus_hours(F.col("slot"), age).alias("run_hour")
    ).agg(
        F.min(age).alias("last_age"),
        F.max(age).alias("first_age"),
        *(get_latest_slot_value(name).alias(name) for name in CONTINUOUS_COLUMNS),
        *(
            get_first_value(c, age == n).alias(f"{c}_{n}")
            for c in ("pty", LABEL)
            for n in _LOOKBACK_OFFSETS
        ),
        *quality_aggregates(),
    )


def build_run_windows_between(
    star: StarSchema,
    start_hour: datetime,
    end_hour: datetime,
    options: FeatureOptions = FeatureOptions(),
) -> DataFrame:
    """Build run windows for an inclusive range of local hours, reading only the dates needed."""
    readings = star.readings_between(
        start_hour - timedelta(hours=LOOKBACK_HOURS), end_hour
    )
    in_range = F.col("run_hour").between(wall_clock(start_hour), wall_clock(end_hour))
    return build_run_windows(pivot_readings(readings), options).where(in_range)


def build_window_features(
    windows_df: DataFrame, options: FeatureOptions = FeatureOptions()
) -> DataFrame:
    """Build the feature row for the last slot of each valid window, with its `run_hour`.

    If a city stops reporting, several runs share the same last slot; the earliest run is kept.
    """
    # If a slot has no precipitation type, at most two others have one, so the mode is the smaller.
    pty_mode = F.least(*(f"pty_{n}" for n in _LOOKBACK_OFFSETS))
    pty_by_age = F.array(*(F.coalesce(f"pty_{n}", pty_mode) for n in _LOOKBACK_OFFSETS))
    newer, middle, older = (F.col(f"{LABEL}_{n}") for n in _LOOKBACK_OFFSETS)
    delay_by_age = F.array(
        newer, F.coalesce(middle, older + (newer - older) / 2), older
    )

    last_age = F.col("last_age")
    first_age = F.col("first_age")
    feature_cols = calendar_columns(F.col("timestamp"))
    for name, values in (("pty", pty_by_age), (LABEL, delay_by_age)):
        feature_cols[name] = values[last_age]
        for lag in (1, 2):
            feature_cols[f"{name}_lag{lag}"] = F.when(
                last_age + lag <= first_age, F.get(values, last_age + lag)
            )
    if not options.fixed_weekdays:
        first_weekday = weekday_code(plus_hours(F.col("run_hour"), -first_age))
        feature_cols["day_of_week_encoded"] = (
            first_weekday < feature_cols["day_of_week_encoded"]
        ).cast("int")

    features_df = (
        windows_df.where(
            is_valid_group(F.col("codes"), F.col("repeated"), options.required_codes)
        )
        .withColumn("timestamp", plus_hours(F.col("run_hour"), -last_age))
        .withColumns(feature_cols)
    )
    return first_per_key(RUN_FEATURES.conform(features_df), FEATURES.key, "run_hour")


def replay_features(
    readings: DataFrame, options: FeatureOptions = FeatureOptions()
) -> DataFrame:
    """Return the rows the hourly job would have written had it run at every hour of the readings."""
    return build_window_features(
        build_run_windows(pivot_readings(readings), options), options
    )
