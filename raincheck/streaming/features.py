"""Compute hourly features from a stream of facts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from raincheck.functions.clock import wall_clock
from raincheck.plans.features import FeatureOptions
from raincheck.plans.hourly import build_run_windows, build_window_features
from raincheck.plans.measures import pivot_readings
from raincheck.plans.star import StarSchema
from raincheck.runtime.scratch import materialize_with_metrics
from raincheck.schemas import TableSpec
from raincheck.sources.table import ColumnRange, Table
from raincheck.streaming.runner import Progress
from raincheck.weather import LOOKBACK_HOURS

log = logging.getLogger(__name__)

PENDING_READINGS = TableSpec(
    "open_readings",
    "city STRING, observed_at TIMESTAMP_NTZ, category_code STRING, measurement_value DECIMAL(10,2)",
    key=("city", "observed_at", "category_code"),
)
LATE_READINGS = replace(PENDING_READINGS, name="late_readings")

_LOOKBACK = timedelta(hours=LOOKBACK_HOURS)
_ONE_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class HourlyFeatureStream:
    """Computes each hour's features once a fact with a later event time arrives.

    Fact batches should arrive in event-time order. Feature rows are never updated once written, so
    late-arriving readings are stored in `late_readings` and a warning is logged.
    `star` is called on every micro-batch because loads add dimension rows. The only state is
    `open_readings`, which holds the two-hour lookback needed by upcoming runs.
    """

    star: Callable[[], StarSchema]
    features: Table
    open_readings: Table
    late_readings: Table
    options: FeatureOptions = FeatureOptions()

    def start(self, facts: Table, stream_config: Progress) -> StreamingQuery:
        return stream_config.follow(facts, self.advance)

    def advance(self, facts: DataFrame, label: str) -> None:
        """Process a micro-batch of facts and compute features for the hours it completes."""
        if self.open_readings.has_batch(label):
            return
        event_time = F.col("observed_at")
        is_new = F.col("carried_at").isNull()
        state_df = self.open_readings.read().withColumn("carried_at", event_time)
        new_df = (
            self.star()
            ._replace(facts=facts)
            .readings()
            .select(*PENDING_READINGS.columns)
        )
        readings, metrics = materialize_with_metrics(
            state_df.unionByName(new_df, allowMissingColumns=True),
            before=F.coalesce(F.max("carried_at"), F.min(event_time)),
            now=F.max(event_time),
            oldest_new=F.min(F.when(is_new, event_time)),
        )
        watermark = metrics["now"]
        if watermark is None:
            return
        last_run = (metrics["before"] - _ONE_MICROSECOND).replace(
            minute=0, second=0, microsecond=0
        )
        if metrics["oldest_new"] and metrics["oldest_new"] <= last_run:
            late_df = readings.where(is_new & (event_time <= wall_clock(last_run)))
            count = self.late_readings.append(late_df, label).count()
            log.warning(
                "%d readings missed their hour; see %s", count, self.late_readings.path
            )
        self._run_hours(readings, metrics["before"], watermark - _ONE_MICROSECOND)
        self.open_readings.replace(
            readings.where(event_time >= wall_clock(watermark - _LOOKBACK)), label
        )

    def finish(self) -> None:
        """Compute features for the remaining hours after the stream has ended."""
        state_df = self.open_readings.read()
        (watermark,) = state_df.agg(F.max("observed_at")).first()
        if watermark is not None:
            self._run_hours(state_df, watermark, watermark + _LOOKBACK)

    def _run_hours(self, readings: DataFrame, start: datetime, end: datetime) -> None:
        windows = build_run_windows(pivot_readings(readings), self.options)
        features_df = build_window_features(
            ColumnRange("run_hour", start, end).select(windows), self.options
        )
        self.features.insert_missing(
            features_df, ColumnRange("timestamp", start - _LOOKBACK, end)
        )
