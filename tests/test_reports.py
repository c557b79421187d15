"""Test reports on small synthetic inputs against hand-calculated expected values."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.plans import feature_table, fetching, lifecycle, responses, staging
from raincheck.plans.features import backfill_features
from raincheck.plans.hourly import replay_features
from raincheck.plans.quality import find_series_gaps
from raincheck.plans.reports import build_weather_rollup
from raincheck.plans.training_set import drift
from tests import builders as make
from tests.builders import (
    READINGS_SCHEMA,
    at,
    body,
    event,
    create_df,
    item,
    response,
    staged,
    collect_sorted,
)

NAN = float("nan")
DAY = date(2025, 3, 13)


def readings(spark, *rows):
    """Build a readings DataFrame from (city, time, code, value, nx) tuples."""
    records = [
        (city, ts, code, Decimal(value), nx, 1) for city, ts, code, value, nx in rows
    ]
    return create_df(spark, READINGS_SCHEMA, records).withColumn(
        "base_date", F.col("observed_at").cast("date")
    )


def test_missed_requests(spark):
    valid_body = body([item()])
    raw_responses = [
        response(1, None, http_status=503, requested_at=at(12, 14, 59)),
        response(2, valid_body, requested_at=at(12, 14, 59)),
        response(3, body([]), requested_at=at(12, 15, 0)),
        response(4, None, http_status=None, requested_at=at(12, 15, 1)),
        response(5, valid_body, http_status=404, nx=2, requested_at=at(12, 15, 30)),
        response(6, valid_body, nx=9, requested_at=at(12, 15, 30)),
    ]
    df = create_df(spark, schemas.RESPONSES, raw_responses)
    missed = fetching.find_missed_requests(
        make.lookup_tables(spark)[0], df, fetching.get_requested_span(df)
    )
    assert collect_sorted(missed) == [
        (1, 1, at(13, 0), 2, "bad_body"),
        (2, 1, at(12, 23), 0, "never_asked"),
        (2, 1, at(13, 0), 1, "no_answer"),
    ]


def test_response_consistency(spark):
    mismatched = [
        item(nx=2),
        item(ny=None),
        item(time="0930"),
        item(time=None),
        item(day="20250312"),
    ]
    raw_responses = [
        response(1, body([item(), item(time="900")], totalCount=2)),
        response(2, body(mismatched, totalCount=6)),
        response(3, body([item()], totalCount="many").replace('"00"', "null")),
        response(4, body([])),
    ]
    parsed = responses.parse_responses(
        create_df(spark, schemas.RESPONSES, raw_responses)
    )
    assert collect_sorted(responses.check_response_consistency(parsed)) == [
        (1, "00", 2, 2, False, 0, 0),
        (2, "00", 6, 5, True, 2, 3),
        (3, None, None, 1, False, 0, 0),
    ]


def test_staging_backlog(spark):
    rows = [
        staged(1, processed=True, load_timestamp=at(1)),
        staged(2, load_timestamp=at(5)),
        staged(3, load_timestamp=at(4)),
        staged(4, processed=None, load_timestamp=at(2)),
        staged(5, nx=None, base_date=None, load_timestamp=None),
        staged(6, nx=2, processed=True),
    ]
    assert collect_sorted(staging.backlog(create_df(spark, schemas.STAGING, rows))) == [
        (None, 1, None, 1, 0, 0, 5, 5, None),
        (1, 1, DAY, 2, 1, 1, 2, 3, at(4)),
    ]


def test_conflicting_replays(spark):
    values = ("7", "07.0", "x", "8", "7.004", "7.005")
    rows = [
        staged(n, value=v, base_time=("900", "0900")[n % 2])
        for n, v in enumerate(values)
    ]
    rows += [
        staged(10, "REH", "1"),
        staged(11, "REH", "1.00"),
        staged(12, value="9", nx=None),
    ]
    assert collect_sorted(
        staging.conflicting_replays(create_df(spark, schemas.STAGING, rows))
    ) == [(at(13, 9), 1, 1, "T1H", 5, 3, Decimal("7.00"), Decimal("7.01"), 3)]


def test_late_arrivals(spark):
    on_time = at(13, 0)
    delays = {"PTY": -30, "REH": 659, "RN1": 179 * 60, "T1H": 180 * 60}
    rows = [
        staged(n, code, load_timestamp=on_time + timedelta(seconds=seconds))
        for n, (code, seconds) in enumerate(delays.items())
    ]
    rows += [
        staged(7, "PTY", load_timestamp=at(20)),
        staged(8, "WSD", load_timestamp=None),
    ]
    rows += [
        staged(9, "WSD"),
        staged(10, nx=2, load_timestamp=on_time - timedelta(seconds=30)),
    ]
    assert collect_sorted(
        staging.late_arrivals(create_df(spark, schemas.STAGING, rows))
    ) == [
        (1, 1, 4, 10, 180, 180, 1),
        (2, 1, 1, -1, -1, -1, 0),
    ]


def test_weather_rollup(spark):
    df = readings(
        spark,
        *[("Aster", at(13, 9), "T1H", 2, 1)] * 2,
        ("Aster", at(14, 0), "T1H", 5, 2),
        (None, at(13, 9), "T1H", -9, 1),
    )
    assert collect_sorted(build_weather_rollup(df)) == [
        ("all", "T1H", None, None, 4, 2, -9, 5, 0.0),
        ("city", "T1H", None, None, 1, 1, -9, -9, -9.0),
        ("city", "T1H", "Aster", None, 3, 2, 2, 5, 3.0),
        ("city_day", "T1H", None, DAY, 1, 1, -9, -9, -9.0),
        ("city_day", "T1H", "Aster", DAY, 2, 1, 2, 2, 2.0),
        ("city_day", "T1H", "Aster", date(2025, 3, 14), 1, 1, 5, 5, 5.0),
    ]


def test_series_gaps(spark):
    timestamps = (at(13, 18, 59), at(13, 19), at(13, 19, 30), at(13, 22), at(14, 0))
    series = [(f"name {n}", ts, "T1H", 0, 1) for n, ts in enumerate(timestamps)]
    other_series = (None, at(13, 20), "REH", 0, 1), (None, at(13, 21), "T1H", 0, 2)
    assert collect_sorted(
        find_series_gaps(readings(spark, *series, *other_series))
    ) == [
        (1, 1, "T1H", at(13, 20), at(13, 21), 2, False),
        (1, 1, "T1H", at(13, 23), at(13, 23), 1, True),
    ]


def test_feature_table_audit(spark):
    (base_row,) = make.feature_rows("Aster", 1)
    columns = ("timestamp", "delay_hours", "delay_hours_lag1", "delay_hours_lag2")
    overrides = [
        (at(3, 0), 1.0, 9.0, 9.0),
        (at(3, 1), 2.0, 1.0000005, NAN),
        (at(3, 2), -1.0, 2.00001, 1.5),
        (at(3, 2, 30), 0.0, 9.0, 9.0),
        (at(3, 4), None, 9.0, 0.0),
    ]
    df = create_df(
        spark,
        schemas.FEATURES,
        [{**base_row, **dict(zip(columns, row))} for row in overrides],
    )
    assert collect_sorted(feature_table.audit_features(df)) == [
        ("Aster", 5, at(3, 0), at(3, 4), 1, 3, 1, 2)
    ]


def test_hourly_backfill_skew(spark):
    temperatures = {at(13, 9): 10, at(13, 10): None, at(13, 11): 16}
    batches = (
        make.observed("Aster", hour, t1h=t1h) for hour, t1h in temperatures.items()
    )
    df = create_df(
        spark, READINGS_SCHEMA, [reading for batch in batches for reading in batch]
    )
    skew = collect_sorted(
        feature_table.compare_features(backfill_features(df), replay_features(df))
    )
    # At 10:00 the backfill interpolates to 13, while the hourly run forward-fills 10.
    # Lag values are unknown for the earliest rows.
    assert len(skew) == 16 and [row for row in skew if row[2:] != (3, 0, 0, 0.0)] == [
        ("Aster", "delay_hours_lag1", 3, 1, 0, 0.0),
        ("Aster", "delay_hours_lag2", 3, 2, 0, 0.0),
        ("Aster", "pty_lag1", 3, 1, 0, 0.0),
        ("Aster", "pty_lag2", 3, 2, 0, 0.0),
        ("Aster", "t1h", 3, 0, 1, 3.0),
    ]


def test_feature_drift(spark):
    values = {
        "t1h": [1, 2, 2, 3, 2, 9],
        "reh": [1, 1, 1, 1, 1, 1],
        "wsd": [1, 2, 3, 4, 5, 6],
    }
    rows = make.feature_rows("Aster", 7) + make.feature_rows("Lone", 1)
    for name, series in values.items():
        for row, value in zip(rows, [*map(float, series), NAN]):
            row[name] = value
    drift_df = drift(create_df(spark, schemas.FEATURES, rows)).where(
        F.col("feature").isin(*values)
    )
    assert collect_sorted(drift_df) == [
        ("Aster", "reh", 4, 2, 0.0),
        ("Aster", "t1h", 4, 2, 0.5),
        ("Aster", "wsd", 4, 2, 1.0),
    ]


def test_retraining_due(spark):
    cutoffs = {"Edge": at(3, 1), "Stale": at(3, 0, 59), "Vague": None, "Fresh": at(10)}
    log = [event(1, city="Waiting", data_timestamp_max=at(10))]
    for n, (city, cutoff) in enumerate(cutoffs.items(), start=1):
        log += [event(2 * n, city=city, data_timestamp_max=cutoff)]
        log += [event(2 * n + 1, "promote", city)]
    rows = [
        row
        for city in (*cutoffs, "Waiting")
        for row in make.feature_rows(city, 2, at(10))
    ]
    due = lifecycle.check_retraining_due(
        create_df(spark, schemas.TRACKING_LOG, log),
        create_df(spark, schemas.FEATURES, rows),
    )
    assert collect_sorted(due) == [
        ("Edge", 1, at(3, 1), at(10, 1), 2, False),
        ("Fresh", 1, at(10), at(10, 1), 1, False),
        ("Stale", 1, at(3, 0, 59), at(10, 1), 2, True),
        ("Vague", 1, None, at(10, 1), 2, True),
        ("Waiting", None, None, at(10, 1), 2, True),
    ]


@pytest.mark.parametrize(
    ("errors", "expected"),
    [
        ([0.5, 0.51, NAN], [(1, 0.5, None, None, 1, "first")]),
        ([0.3, "promote", 0.1, 0.2], [(3, 0.2, 1, 0.3, 2, "better")]),
        ([0.3, "promote", 0.3], [(2, 0.3, 1, 0.3, 2, "same")]),
        ([0.3, "promote", "promote", 0.4], [(2, 0.4, 1, 0.3, 1, "worse")]),
        ([0.3, "promote", None], []),
    ],
)
def test_compare_staging_to_prod(spark, errors, expected):
    log = [
        event(n, e) if e == "promote" else event(n, rmse=e)
        for n, e in enumerate(errors)
    ]
    comparison = lifecycle.compare_staging_to_prod(
        create_df(spark, schemas.TRACKING_LOG, log)
    )
    assert collect_sorted(comparison.drop("city")) == expected
