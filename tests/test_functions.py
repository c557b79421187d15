"""Tests for column expressions against hand-computed cases and Python's built-in parsers."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from raincheck.functions import calendar, clock, numeric
from raincheck.functions.items import parse_item_fields
from raincheck.functions.json import is_json
from raincheck.functions.labels import DelayLabel, DelayRule
from tests.builders import HOUR, at, create_df, item, collect_sorted


def evaluate(spark, column_fn, values, data_type="STRING") -> list:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, cases: dict, data_type="STRING") -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_minute_of_day_handles_all_strings_up_to_four_digits(spark):
    texts = [f"{n:0{width}d}" for width in (1, 2, 3, 4) for n in range(10**width)]
    time_parts = (divmod(int(text), 100) for text in texts)
    expected = [h * 60 + m if h < 24 and m < 60 else None for h, m in time_parts]
    assert evaluate(spark, clock.minute_of_day, texts) == expected


def test_valid_time_returns_null_for_malformed_input(spark):
    texts = ["", " 900", "900\n", "+900", "09:00", "00900", "９００", None]
    assert_maps(spark, clock.valid_time, {"30": "0030", **dict.fromkeys(texts)})


def test_pad_time_preserves_long_and_non_numeric_strings(spark):
    assert_maps(
        spark, clock.pad_time, {"9": "0009", "12345": "12345", "9a": "9a", "": ""}
    )


def test_parse_compact_date_requires_valid_eight_digit_date(spark):
    invalid_cases = dict.fromkeys(
        ["20250229", "2025031", "202503011", "2025-03-01", "00000101", None]
    )
    assert_maps(
        spark,
        clock.parse_compact_date,
        {"20240229": date(2024, 2, 29), **invalid_cases},
    )


def test_timestamp_round_trips_in_session_timezone_dst_gap(spark):
    invalid_cases = dict.fromkeys(
        ["2025-03-09 02:30", "2025-03-09T02:30:00", "2025-03-09 23:59:60"]
    )
    assert_maps(
        spark,
        clock.parse_timestamp,
        {"2025-03-09 02:30:00": at(9, 2, 30), **invalid_cases},
    )
    timestamp = at(9, 2, 30) + timedelta(microseconds=999_999)
    assert_maps(
        spark, clock.timestamp_text, {timestamp: "2025-03-09 02:30:00"}, "TIMESTAMP_NTZ"
    )


def test_local_hour_is_nine_hours_ahead(spark):
    cases = {at(8, 17, 59): at(9, 2), at(12, 15, 10): at(13, 0)}
    assert_maps(spark, clock.local_hour, cases, "TIMESTAMP_NTZ")
    assert clock.local_run_hour(at(12, 15, 10)) == at(13, 0)
    assert clock.local_run_hour(
        datetime(2025, 3, 12, 16, 10, tzinfo=timezone(HOUR))
    ) == at(13, 0)


def test_minutes_between_floors_positive_and_negative_intervals(spark):
    start = clock.wall_clock(at(5))
    cases = {at(5) + timedelta(seconds=s): s // 60 for s in (-61, -60, -1, 0, 59, 60)}
    assert_maps(
        spark, lambda end: clock.minutes_between(start, end), cases, "TIMESTAMP_NTZ"
    )


def test_weekday_name_code_and_weekend_flag(spark):
    week = [date(2025, 3, day) for day in range(3, 10)]
    assert evaluate(spark, calendar.weekday_name, week, "DATE") == list(
        calendar.WEEKDAYS
    )
    assert evaluate(spark, calendar.weekday_code, week, "DATE") == [1, 5, 6, 4, 0, 2, 3]
    assert evaluate(spark, calendar.weekend_flag, week, "DATE") == [0, 0, 0, 0, 0, 1, 1]


@given(st.lists(st.decimals(-(10**9), 10**9, places=3), min_size=50, max_size=100))
def test_measurements_round_half_away_from_zero(spark, numbers):
    rounded = (number.quantize(Decimal("0.01"), ROUND_HALF_UP) for number in numbers)
    expected = [value if abs(value) < 10**8 else None for value in rounded]
    texts = [
        f"{number:f}" if n % 2 else f" {number:+e} " for n, number in enumerate(numbers)
    ]
    assert evaluate(spark, numeric.parse_measurement, texts) == expected


def test_numeric_parsers_accept_only_decimal_literals(spark):
    texts = ["NaN", "Infinity", "3,5", "1.5mm", "1.5d", "0x1p3", ".", "", "\t1", None]
    invalid_cases = dict.fromkeys(texts)
    assert_maps(
        spark, numeric.parse_number, {"-.5E1": -5.0, "7.": 7.0, **invalid_cases}
    )
    edge_cases = {
        "1e-999999999": Decimal(0),
        "1e999999999": None,
        "-998.9": Decimal("-998.9"),
    }
    assert_maps(spark, numeric.parse_measurement, {**edge_cases, **invalid_cases})


def _parse_strict_json(text: str) -> list:
    """Parse strict JSON into a single-element list, or return an empty list if invalid."""
    try:
        return [json.loads(text, parse_constant=lambda name: int(name))]
    except ValueError:
        return []


def test_corrupted_item_parsing_matches_python_json(spark):
    valid_json = json.dumps(item())
    # Deliberately corrupt a synthetic item by truncating it, or deleting or inserting a character.
    offsets = range(len(valid_json) + 1)
    texts = [valid_json[:n] for n in offsets] + [
        valid_json[:n] + valid_json[n + 1 :] for n in offsets
    ]
    texts += [
        valid_json[:n] + char + valid_json[n:]
        for n in offsets
        for char in ",\"'\\}]0 \n"
    ]
    assert evaluate(spark, is_json, texts) == [
        bool(_parse_strict_json(text)) for text in texts
    ]

    field_names = ("baseDate", "baseTime", "category", "obsrValue")
    actual = evaluate(spark, lambda text: parse_item_fields(text, *field_names), texts)
    expected = [
        tuple(map((_parse_strict_json(text) or [{}])[0].get, field_names))
        for text in texts
    ]
    assert [tuple(fields or [None] * len(field_names)) for fields in actual] == expected


def test_delay_rules_at_their_thresholds(spark):
    cases = {
        (0.0, 0.99, 6.99, 0.0): 0.0,
        (0.0, 0.0, 0.0, 30.0): 0.0,
        (0.0, 0.0, 0.0, 30.01): 0.5,
        (1.0, 1.0, 7.0, -0.01): 1.5,
        (1.0, None, None, None): 0.5,
    }
    df = create_df(spark, "pty DOUBLE, rn1 DOUBLE, wsd DOUBLE, t1h DOUBLE", cases)
    assert [delay for (delay,) in df.select(DelayLabel().base()).collect()] == [
        *cases.values()
    ]


def test_custom_rules_are_summed_and_capped(spark):
    label = DelayLabel(
        (DelayRule("some", "value > 0", 1.0), DelayRule("much", "value > 5", 4.0)),
        cap=2,
    )
    assert_maps(spark, lambda _: label.base(), {0: 0.0, 1: 1.0, 6: 2.0}, "INT")


def test_noise_is_uniform_deterministic_and_keeps_delays_non_negative(spark):
    def generate_labels(seed: int, num_partitions: int) -> list[tuple]:
        label = DelayLabel(
            (DelayRule("late", "id >= 1000", 1.0),), noise=0.2, seed=seed
        )
        df = spark.range(9000, numPartitions=num_partitions)
        return collect_sorted(df.withColumn("delay", label.hours("id")))

    actual = generate_labels(42, 1)
    assert actual == generate_labels(42, 5) != generate_labels(43, 1)
    assert min(delay for _, delay in actual[:1000]) == 0
    buckets = [int((delay - 0.8) / 0.1) for _, delay in actual[1000:]]
    assert set(buckets) == {0, 1, 2, 3}
    assert all(abs(buckets.count(bucket) - 2000) < 200 for bucket in range(4))
