"""Hourly time series operators: resampling, gap filling and lags.

After `first_per_hour`, a series has at most 8,784 rows per year regardless of its reading count,
which bounds the size of each window partition. Windows run only over observed hours and record each
hour's nearest non-null neighbors. Gaps are then repartitioned across all tasks and filled
arithmetically, so even an outlier date centuries away does not cause skew. For data without such a
bound, use `raincheck.operators.series`.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from raincheck.functions.clock import hour_start, hours_between, plus_hours
from raincheck.operators.series import value_after, whole
from raincheck.runtime.session import get_shuffle_partitions

# Ranges are split into chunks of this many hours, then repartitioned and exploded.
_CHUNK_HOURS = 10_000
LAGS = (1, 2)


def explode_range(
    df: DataFrame, key: Sequence[str], output_col: str, end: Column
) -> DataFrame:
    """Repeat each row, identified by `key`, with `output_col` from 0 to its `end`, inclusive."""
    start = F.col("_start")
    return (
        df.withColumn(
            "_start", F.explode(F.sequence(F.lit(0), end, F.lit(_CHUNK_HOURS)))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *key, "_start")
        .withColumn(
            output_col,
            F.explode(F.sequence(start, F.least(start + _CHUNK_HOURS - 1, end))),
        )
        .drop("_start")
    )


def explode_hours(df: DataFrame, start: Column, end: Column, time: str) -> DataFrame:
    """Repeat each row for every hour from `start` to `end`, inclusive, in the `time` column."""
    offsets_df = explode_range(df, df.columns, time, hours_between(start, end))
    return offsets_df.withColumn(time, plus_hours(start, F.col(time)))


class GridNeighbors(NamedTuple):
    """A dense grid `hour` and a column's nearest non-null points on either side, inclusive."""

    hour: Column
    before: Column
    after: Column

    @property
    def observed(self) -> Column:
        """The value observed at this hour, or null if there is none."""
        return F.when(self.before["hour"] == self.hour, self.carried)

    @property
    def carried(self) -> Column:
        """The forward-filled value."""
        return self.before["value"]

    @property
    def upcoming(self) -> Column:
        """The backward-filled value."""
        return self.after["value"]

    @property
    def interpolated(self) -> Column:
        """The linearly interpolated value, or the nearest value outside the observed range."""
        start = self.carried
        end = self.upcoming
        start_hour = self.before["hour"]
        gap_hours = self.after["hour"] - start_hour
        estimate = F.when(
            gap_hours > 0, start + (end - start) * (self.hour - start_hour) / gap_hours
        )
        return F.coalesce(estimate, start, end)


class HourlyGrid:
    """Operators for hourly series partitioned by `key` and ordered by the `time` column."""

    def __init__(self, *key: str, time: str = "timestamp"):
        self.key = key
        self.time = time

    @property
    def ordered(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(self.time)

    def first_per_hour(
        self,
        df: DataFrame,
        event_time_col: str,
        columns: Sequence[str],
        *extra_aggs: Column,
    ) -> DataFrame:
        """Aggregate by observed hour: each column's earliest non-null value, plus `extra_aggs`."""
        event_time = F.col(event_time_col)
        earliest = (
            F.min_by(c, F.when(F.col(c).isNotNull(), event_time)).alias(c)
            for c in columns
        )
        return df.groupBy(*self.key, hour_start(event_time).alias(self.time)).agg(
            *earliest, *extra_aggs
        )

    def densify(
        self,
        hourly_df: DataFrame,
        filled: Sequence[str] = (),
        lagged: Sequence[str] = (),
        **constants: Column,
    ) -> DataFrame:
        """Insert a row of nulls for every missing hour in a series, regardless of gap length.

        Every row gets a zero-based `hour_no`, the series' `last_hour_no`, and the `constants`, such
        as a `mode`, which are computed over the observed hours. It also gets the helper columns
        required by `around` for the `filled` columns and by `earlier` for the `lagged` columns.
        """
        time = F.col(self.time)
        step = F.col("_step")
        window = self.ordered
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        hour_no = hours_between(F.first(time).over(running_window), time)
        window_cols = {
            **constants,
            "last_hour_no": F.max("hour_no").over(whole(window)),
        }
        for column in (*filled, *lagged):
            point = F.struct(
                F.col("hour_no").alias("hour"), F.col(column).alias("value")
            )
            point = F.when(F.col(column).isNotNull(), point)
            window_cols[f"_{column}_next"] = value_after(point, window)
            for lag in (0, *LAGS) if column in lagged else (0,):
                frame = window.rowsBetween(Window.unboundedPreceding, -lag)
                window_cols[f"_{column}_{lag}"] = F.last(point, ignorenulls=True).over(
                    frame
                )
        missing_hours = F.zeroifnull(
            F.lead("hour_no").over(window) - F.col("hour_no") - 1
        )
        annotated_df = hourly_df.withColumn("hour_no", hour_no).withColumns(
            {**window_cols, "_skipped": missing_hours}
        )
        value_cols = [c for c in hourly_df.columns if c not in (*self.key, self.time)]
        return explode_range(
            annotated_df, (*self.key, self.time), "_step", F.col("_skipped")
        ).select(
            *self.key,
            plus_hours(time, step).alias(self.time),
            *(F.when(step == 0, F.col(c)).alias(c) for c in value_cols),
            (F.col("hour_no") + step).alias("hour_no"),
            *window_cols,
        )

    @staticmethod
    def around(column: str) -> GridNeighbors:
        """Return a `filled` or `lagged` column's non-null neighbors at each dense grid hour."""
        hour = F.col("hour_no")
        latest = F.col(f"_{column}_0")
        after = F.when(latest["hour"] == hour, latest).otherwise(
            F.col(f"_{column}_next")
        )
        return GridNeighbors(hour, latest, after)

    @staticmethod
    def earlier(column: str, lag_hours: Column | int) -> GridNeighbors:
        """Return a `lagged` column's non-null neighbors `lag_hours` earlier, up to `max(LAGS)`."""
        hour = F.col("hour_no") - lag_hours
        points = [F.col(f"_{column}_{suffix}") for suffix in (*LAGS[::-1], 0, "next")]
        before = F.coalesce(
            *(F.when(point["hour"] <= hour, point) for point in points[::-1])
        )
        after = F.coalesce(*(F.when(point["hour"] >= hour, point) for point in points))
        return GridNeighbors(hour, before, after)

    def mode(self, column: str) -> Column:
        """Return the series' most frequent value, choosing the smallest in a tie."""
        return F.mode(column, deterministic=True).over(whole(self.ordered))

    def codes_held(self, *codes: Column) -> Column:
        """Return a bitmask of the series' codes (0 to 30). Codes must be distinct within a row."""
        row_mask = sum((F.zeroifnull(_bit(code)) for code in codes), F.lit(0))
        return F.bit_or(row_mask).over(whole(self.ordered))

    @staticmethod
    def ordinal(code: Column, bitmask: Column) -> Column:
        """Return the zero-based rank of `code` in a bitmask from `codes_held`."""
        return F.bit_count(bitmask.bitwiseAND(_bit(code) - 1))

    def hours_ago(self, column: str, lag_hours: int) -> Column:
        """Return the value exactly `lag_hours` earlier, or null if that hour is missing."""
        window = self.ordered
        target_time = plus_hours(F.col(self.time), -lag_hours)
        return F.coalesce(
            *(
                F.when(
                    F.lag(self.time, n).over(window) == target_time,
                    F.lag(column, n).over(window),
                )
                for n in range(1, lag_hours + 1)
            )
        )


def _bit(code: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), code.cast("int"))
