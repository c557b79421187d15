"""Tests for feature engineering against hand-computed series, and for the feature jobs."""

from __future__ import annotations

import math
import random
from dataclasses import replace
from datetime import timedelta

import pytest

from raincheck.errors import EmptyInputError, SchemaError
from raincheck.jobs import features as jobs
from raincheck.operators.keys import last_per_key
from raincheck.plans import quality
from raincheck.plans.features import (
    CONSISTENT_OPTIONS,
    FeatureOptions,
    backfill_features,
    build_past_only_features,
)
from raincheck.plans.hourly import (
    replay_features,
    build_run_windows,
    build_window_features,
)
from raincheck.plans.measures import pivot_readings
from raincheck.schemas import FEATURES
from raincheck.sources.table import ColumnRange
from raincheck.sources.warehouse import Warehouse
from raincheck.weather import FEATURE_VALUE_COLUMNS, KNOWN_CODES
from tests.builders import (
    READINGS_SCHEMA,
    at,
    feature_rows,
    create_df,
    observed,
    collect_sorted,
)
from tests.comparison import assert_dataframes_equal

# Friday night to Saturday morning, with two missing hours and a null final temperature.
CROSS_MIDNIGHT_READINGS = [
    *observed("Aster", at(14, 22), pty=0, reh=60, rn1=0, t1h=4, wsd=2),
    *observed("Aster", at(15, 1), pty=1, reh=90, rn1=3, t1h=-2, wsd=8),
    *observed("Aster", at(15, 2), pty=1, reh=80, rn1=0.5, t1h=None, wsd=7),
]
EXACT_MATCH_COLUMNS = [
    name for name in FEATURE_VALUE_COLUMNS if not name.endswith("_hour")
]


def collect_by_timestamp(df, *columns: str) -> list[tuple]:
    return [row[1:] for row in collect_sorted(df, "timestamp", *columns)]


def test_backfill_interpolates_gap_across_midnight(spark):
    features_df = backfill_features(
        create_df(spark, READINGS_SCHEMA, CROSS_MIDNIGHT_READINGS)
    )
    assert collect_by_timestamp(features_df, *EXACT_MATCH_COLUMNS) == [
        (14, 22, 0, 0, 0, 60, 0, 4, 2, 0, 0, 0, 0, 0),
        (15, 15, 1, 1, 1, 70, 1, 2, 4, 0, 0, 0, 0, 0.5),
        (15, 8, 1, 1, 1, 80, 2, 0, 6, 1, 0, 0.5, 0, 1),
        (15, 1, 1, 1, 1, 90, 3, -2, 8, 1, 1, 1, 0.5, 1.5),
        (15, 2, 1, 1, 1, 80, 0.5, -2, 7, 1, 1, 1.5, 1, 0.75),
    ]
    assert collect_by_timestamp(features_df, "sin_hour")[1][0] == pytest.approx(
        math.sin(2 * math.pi * 15 / 24)
    )


def test_options_enable_grid_calendar_and_stepwise_fill(spark):
    options = FeatureOptions(interpolate=False, grid_calendar=True, fixed_weekdays=True)
    features_df = backfill_features(
        create_df(spark, READINGS_SCHEMA, CROSS_MIDNIGHT_READINGS), options
    )
    assert collect_by_timestamp(
        features_df, "day", "hour", "day_of_week_encoded", "reh", "t1h"
    ) == [
        (14, 22, 0, 60, 4),
        (14, 23, 0, 90, -2),
        (15, 0, 2, 90, -2),
        (15, 1, 2, 90, -2),
        (15, 2, 2, 80, None),
    ]


def test_hourly_features_use_only_three_slot_window(spark):
    features_df = replay_features(
        create_df(spark, READINGS_SCHEMA, CROSS_MIDNIGHT_READINGS)
    )
    assert collect_by_timestamp(features_df, "run_hour", *EXACT_MATCH_COLUMNS) == [
        (at(14, 22), 14, 22, 0, 0, 0, 60, 0, 4, 2, None, None, None, None, 0),
        (at(15, 1), 15, 1, 1, 0, 1, 90, 3, -2, 8, None, None, None, None, 1.5),
        (at(15, 2), 15, 2, 1, 0, 1, 80, 0.5, -2, 7, 1, None, 1.5, None, 0.75),
    ]


@pytest.mark.parametrize(
    "options",
    [
        FeatureOptions(),
        CONSISTENT_OPTIONS,
        replace(CONSISTENT_OPTIONS, interpolate=False, required_codes=()),
    ],
    ids=["default", "consistent", "stepwise"],
)
def test_hourly_row_matches_last_backfill_row_of_window(spark, options):
    rng, readings = random.Random(3), []
    for city in range(150):
        for minute in rng.sample([0, 20, 40, 60, 90, 120], rng.randint(1, 4)):
            values = {code: rng.choice([None, -1, 0, 1, 2, 8]) for code in KNOWN_CODES}
            readings += observed(
                str(city), at(14, 23) + timedelta(minutes=minute), **values
            )
    readings_df = create_df(spark, READINGS_SCHEMA, readings)
    window_df = ColumnRange("run_hour", at(15, 1), at(15, 1)).select(
        build_run_windows(pivot_readings(readings_df), options)
    )
    expected_df = last_per_key(
        backfill_features(readings_df, options), ["city"], "timestamp"
    )
    assert expected_df.count() > 80
    assert_dataframes_equal(
        build_window_features(window_df, options).drop("run_hour"), expected_df
    )


def test_invalid_cities_are_fully_excluded_and_reported(spark):
    rows = [
        *observed("Lacking", at(1), vec=None, pty=None),
        *observed("Repeating", at(1)),
        *observed("Repeating", at(1), nx=2)[:1],
        *observed("Repeating", at(1, 1)),
        *observed(None, at(1)),
        *observed("Sound", at(1)),
    ]
    readings_df = create_df(spark, READINGS_SCHEMA, rows)
    assert collect_sorted(backfill_features(readings_df), "city") == [("Sound",)]
    assert collect_sorted(quality.rejected_cities(readings_df)) == [
        ("Lacking", "missing", 0, "PTY,VEC", 6, 1),
        ("Repeating", "repeated", 1, "", 17, 2),
    ]


def test_past_only_features_do_not_leak_future_readings(spark):
    earlier_readings = [
        row for row in CROSS_MIDNIGHT_READINGS if row["observed_at"] <= at(15, 1)
    ]
    partial_features, full_features = (
        collect_sorted(
            build_past_only_features(create_df(spark, READINGS_SCHEMA, rows))
        )
        for rows in (earlier_readings, CROSS_MIDNIGHT_READINGS)
    )
    assert partial_features == full_features[:4]
    forward_filled = [(True, 0, 60), (False, 0, 60), (False, 0, 60), (True, 1, 90)]
    assert [row[2:5] for row in partial_features] == forward_filled


def test_store_features_reports_counts_and_does_not_overwrite(spark, warehouse):
    first_batch = feature_rows("Aster", 30)
    second_batch = feature_rows("Aster", 30, start=at(4))
    second_batch[-1]["pty_lag2"] = float("nan")
    jobs.store_features(create_df(spark, FEATURES, first_batch), warehouse.features)
    result = jobs.store_features(
        create_df(spark, FEATURES, second_batch + second_batch[-2:]), warehouse.features
    )
    assert (result.offered, result.inserted, result.total) == (30, 24, 54)
    actual = collect_by_timestamp(warehouse.features.read(), "delay_hours", "pty_lag2")
    assert [delay for delay, _ in actual] == [
        row["delay_hours"] for row in first_batch + second_batch[6:]
    ]
    assert actual[-1][1] is None


def test_store_features_rejects_empty_batch_or_missing_column(spark, warehouse):
    with pytest.raises(EmptyInputError):
        jobs.store_features(create_df(spark, FEATURES, []), warehouse.features)
    with pytest.raises(SchemaError, match="wsd"):
        features_df = create_df(spark, FEATURES, feature_rows("Aster", 1))
        jobs.store_features(features_df.drop("wsd"), warehouse.features)
    assert warehouse.features.version() == 0


def test_feature_jobs_report_omissions_and_are_idempotent(spark, dataset, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), base=dataset)
    runs = [jobs.hourly(warehouse, at(8, 18, 10)) for _ in range(2)]
    assert [(run.offered, run.inserted) for run in runs] == [(3, 2), (3, 0)]
    omissions_df = warehouse.table(jobs.HOURLY_OMISSIONS).read()
    assert collect_sorted(omissions_df, "city", "reason") == [
        ("Dawn ", "missing"),
        ("Twice", "repeated"),
    ]

    first_run = jobs.backfill(warehouse)
    rerun = jobs.backfill(warehouse)
    assert first_run.inserted > 0 and (rerun.inserted, rerun.total) == (
        0,
        first_run.total,
    )
    expected_df = quality.rejected_cities(warehouse.star().readings())
    omissions_df = warehouse.table(jobs.BACKFILL_OMISSIONS).read()
    assert collect_sorted(omissions_df) == collect_sorted(
        expected_df, *omissions_df.columns
    )
