"""Test operators against brute-force implementations, with and without skewed keys."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import accumulate, groupby

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from raincheck.operators import keys
from raincheck.operators.asof import asof_join
from raincheck.operators.grid import HourlyGrid
from raincheck.operators.grouped import apply_per_entity
from raincheck.operators.pivot import pivot
from raincheck.operators.series import (
    OrderedSeries,
    next_non_null,
    aggregate_over_key,
    previous_non_null,
    running_sum,
)
from tests.builders import HOUR, at, create_df, collect_sorted

PARAMETRIZE_SKEW_PATHS = pytest.mark.parametrize(
    "limit", [10, 10_000], ids=["heavy", "light"]
)
SKEWED_KEYS = ("hot", "hot", "hot", None, "warm", *(f"rare{n}" for n in range(3)))


def _first_non_null(values):
    return next((value for value in values if value is not None), None)


@PARAMETRIZE_SKEW_PATHS
def test_scans_match_brute_force_per_key(spark, rows_per_key, limit):
    rows_per_key(limit)
    rng = random.Random(1)
    sparse_values = [n if rng.random() < 0.03 else None for n in range(400)]
    rows = [
        (rng.choice(SKEWED_KEYS), n, value) for n, value in enumerate(sparse_values)
    ]
    rows += [("lone", 0, 5), ("empty", 0, None)]
    value = F.col("value")
    scanned = OrderedSeries.of(
        create_df(spark, "key STRING, n INT, value INT", rows), ["key"], ["n"]
    ).scan(
        total=running_sum(F.col("n")),
        before=previous_non_null(value),
        after=next_non_null(value),
        top=aggregate_over_key(F.max, value),
    )

    expected = set()
    for key, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), lambda r: r[0]
    ):
        _, numbers, values = zip(*group)
        max_value = max((v for v in values if v is not None), default=None)
        for i, total in enumerate(accumulate(numbers)):
            neighbors = _first_non_null(values[:i][::-1]), _first_non_null(
                values[i + 1 :]
            )
            expected.add((key, numbers[i], values[i], total, *neighbors, max_value))
    actual = collect_sorted(scanned.rows)
    assert len(actual) == len(rows) and set(actual) == expected


def test_skewed_key_is_split_into_blocks(spark, rows_per_key):
    rows_per_key(100)
    df = spark.range(3000).withColumn("key", F.least("id", F.lit(1000)))
    series = OrderedSeries.of(df, ["key"], ["id"])
    sizes = [
        block["count"] for block in series.blocks.groupBy("_block").count().collect()
    ]
    assert series.light.count() == 1000
    assert sum(sizes) == 2000 and max(sizes) < 500


@PARAMETRIZE_SKEW_PATHS
def test_asof_join_matches_brute_force(spark, rows_per_key, limit):
    rows_per_key(limit)
    rng = random.Random(2)

    def generate_rows(count: int) -> list[tuple]:
        times = [None, *range(9)]
        return [(rng.choice(SKEWED_KEYS), rng.choice(times), n) for n in range(count)]

    rows = generate_rows(150)
    changes = generate_rows(40)
    joined = asof_join(
        create_df(spark, "key STRING, asked INT, id INT", rows),
        create_df(spark, "key STRING, changed INT, change INT", changes),
        ["key"],
        ("asked", "id"),
        ("changed", "change"),
    )

    def find_latest(key, as_of) -> tuple:
        non_null = (change for change in changes if None not in (*change, as_of))
        matches = (
            (time, n)
            for row_key, time, n in non_null
            if row_key == key and time <= as_of
        )
        return max(matches, default=(None, None))

    assert collect_sorted(joined, "id", "changed", "change") == [
        (n, *find_latest(k, t)) for k, t, n in rows
    ]


def test_sequential_ids_are_contiguous_and_ordered_across_partitions(spark):
    df = spark.range(300_000).select(F.md5(F.col("id").cast("string")).alias("name"))
    numbered = keys.with_sequential_ids(df, "id", ["name"], after=2**40)
    assert len(numbered.inputFiles()) > 1
    ids = numbered.toArrow().sort_by("name")["id"].to_pylist()
    assert ids == list(range(2**40 + 1, 2**40 + 300_001))


def test_first_and_last_per_key_return_entire_rows(spark):
    df = create_df(
        spark,
        "key STRING, n INT, value INT",
        [("a", 1, None), ("a", 2, 7), (None, 3, 8)],
    )
    assert collect_sorted(keys.first_per_key(df, ["key"], "n")) == [
        (None, 3, 8),
        ("a", 1, None),
    ]
    assert collect_sorted(keys.last_per_key(df, ["key"], "n")) == [
        (None, 3, 8),
        ("a", 2, 7),
    ]


@pytest.mark.parametrize("attributes", [(), ("place",)])
def test_pivot_flags_duplicates_of_listed_and_unlisted_codes(spark, attributes):
    rows = [
        *(("e", 1, "X", 1.0, None), ("e", 1, "Y", 2.0, "y"), ("e", 1, "Z", 3.0, "z")),
        *(("e", 2, "X", 1.0, "p"), ("e", 2, "X", 1.0, "p")),
        *(("e", 3, "Z", 1.0, "p"), ("e", 3, "Z", 1.0, "q")),
        *(("e", 4, "A", 1.0, "a"), ("e", 4, "Z", 1.0, "z"), ("e", 4, "Y", 4.0, "y")),
    ]
    long_df = create_df(
        spark, "entity STRING, t INT, code STRING, value DOUBLE, place STRING", rows
    )
    wide_df = pivot(long_df, "entity", "t", "code", "value", ["X", "Y"], attributes)
    assert collect_sorted(wide_df, "t", "repeated") == [
        (1, False),
        (2, True),
        (3, True),
        (4, False),
    ]
    expected = [(1, 1.0, 2.0, "y"), (4, None, 4.0, "a")]
    actual = collect_sorted(wide_df.where("NOT repeated"), "t", "x", "y", *attributes)
    assert actual == [row[: 3 + len(attributes)] for row in expected]


_SERIES_STRATEGY = st.dictionaries(
    st.integers(0, 1500),
    st.none() | st.integers(-9, 9).map(float),
    min_size=1,
    max_size=12,
)


@given(st.lists(_SERIES_STRATEGY, min_size=15, max_size=25))
def test_grid_operators_match_pandas(spark, samples):
    start, grid = at(8, 20), HourlyGrid("key")
    samples = [
        {start + timedelta(minutes=m): v for m, v in series.items()}
        for series in samples
    ]
    rows = [
        (key, *point) for key, series in enumerate(samples) for point in series.items()
    ]
    points = create_df(spark, "key INT, t TIMESTAMP_NTZ, v DOUBLE", rows)
    hourly = grid.first_per_hour(points, "t", ["v"])
    neighbors = grid.around("v")
    dense = grid.densify(hourly, lagged=["v"], usual=grid.mode("v"))
    columns = {
        "past": neighbors.carried,
        "next": neighbors.upcoming,
        "line": neighbors.interpolated,
    }
    for lag in (1, 2):
        columns[f"v_lag{lag}"] = grid.earlier("v", lag).observed
    columns["line_lag2"] = F.when(
        F.col("hour_no") >= 2, grid.earlier("v", 2).interpolated
    )
    result = (
        dense.withColumns(columns).select(*hourly.columns, "usual", *columns).toPandas()
    )

    for key, series in enumerate(samples):
        v = pd.Series(series, dtype=float).sort_index().resample("1h").first()
        fills = {"past": v.ffill(), "next": v.bfill(), "usual": v.mode().min()}
        expected = pd.DataFrame(
            {"v": v, "v_lag1": v.shift(1), "v_lag2": v.shift(2), **fills}
        )
        expected["line"] = v.interpolate("time").bfill()
        expected["line_lag2"] = expected["line"].shift(2)
        actual = result[result["key"] == key].sort_values("timestamp")
        assert list(actual["timestamp"]) == list(expected.index)
        assert actual[list(expected)].to_numpy() == pytest.approx(
            expected.to_numpy(), nan_ok=True
        )


def test_densify_fills_large_gap_across_multiple_tasks(spark):
    grid = HourlyGrid("key")
    rows = [("a", at(1) - 400_000 * HOUR, 0.0), ("a", at(1), 400_000.0)]
    df = create_df(spark, "key STRING, timestamp TIMESTAMP_NTZ, v DOUBLE", rows)
    dense = grid.densify(df, ["v"]).select(
        "timestamp",
        "v",
        grid.around("v").interpolated.alias("line"),
        F.spark_partition_id(),
    )
    actual = (
        dense.toDF("timestamp", "v", "line", "task").toPandas().sort_values("timestamp")
    )
    assert actual["timestamp"].nunique() == 400_001 and actual["v"].count() == 2
    assert list(actual["line"]) == list(range(400_001))
    assert actual["task"].value_counts().max() < len(actual) / 3


def test_time_based_lags_are_null_for_missing_hours(spark):
    grid = HourlyGrid("key")
    points = [("a", at(1, hour), hour) for hour in (0, 2, 3, 6)]
    df = create_df(spark, "key STRING, timestamp TIMESTAMP_NTZ, v INT", points)
    lagged = df.select("v", *(grid.hours_ago("v", n).alias(f"lag{n}") for n in (1, 2)))
    assert collect_sorted(lagged) == [
        (0, None, None),
        (2, None, 0),
        (3, 2, None),
        (6, None, None),
    ]


@PARAMETRIZE_SKEW_PATHS
def test_apply_per_entity_reports_failures_and_continues(spark, rows_per_key, limit):
    rows_per_key(limit)

    def add_running_total(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf["v"].isna().any():
            raise ValueError("a hole")
        if pdf["key"].iloc[0] == "misfit":
            return pdf
        return pdf.assign(total=pdf["v"].cumsum())

    rows = [
        (key, n, float(n * n)) for key in ("long", "holed") for n in reversed(range(45))
    ]
    rows += [("holed", 45, None), ("misfit", 0, 1.0), ("short", 0, 3.0)]
    df = create_df(spark, "key STRING, n INT, v DOUBLE", rows)
    applied = apply_per_entity(
        df, "key", "n", add_running_total, "key STRING, n INT, total DOUBLE"
    )

    sums = [("long", n, sum(k * k for k in range(n + 1))) for n in range(45)]
    assert collect_sorted(applied.results) == [*sums, ("short", 0, 3.0)]
    failures = dict(collect_sorted(applied.failures))
    assert (
        failures.keys() == {"holed", "misfit"}
        and failures["holed"] == "ValueError: a hole"
    )
