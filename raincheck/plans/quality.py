"""Data quality checks for warehouse integrity constraints and the assumptions jobs rely on."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck import schemas
from raincheck.functions.clock import hour_start, hours_between, plus_hours
from raincheck.operators.grid import HourlyGrid
from raincheck.operators.keys import dealt
from raincheck.operators.pivot import code_bit
from raincheck.plans.dimensions import NATURAL_KEYS
from raincheck.plans.measures import quality_aggregates
from raincheck.plans.staging import validate_rows, deduplicate_observations, usable
from raincheck.plans.star import StarSchema
from raincheck.runtime.session import estimate_task_count
from raincheck.schemas import TableSpec
from raincheck.weather import GRID_CELL_KEY, KNOWN_CODES, OBSERVATION_KEY


def _with_omission_reason(
    groups: DataFrame, required_codes: Sequence[str]
) -> DataFrame:
    """Filter to groups with duplicate readings or missing required codes, and add the `reason`."""
    missing_codes = (
        F.when(F.col("codes").bitwiseAND(1 << bit_index) == 0, code)
        for bit_index, code in enumerate(KNOWN_CODES)
        if code in required_codes
    )
    has_duplicates = F.col("repeated")
    has_missing = F.col("missing_codes") != ""
    reason = (
        F.when(has_duplicates & has_missing, "both")
        .when(has_duplicates, "repeated")
        .when(has_missing, "missing")
    )
    return (
        groups.withColumn("missing_codes", F.concat_ws(",", *missing_codes))
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )


def find_omitted_groups(
    df: DataFrame, key: Sequence[str], required_codes: Sequence[str]
) -> DataFrame:
    """Return the groups of pivoted rows or run windows that yield no features, with the reason."""
    groups = df.groupBy(*key).agg(*quality_aggregates())
    return _with_omission_reason(groups, required_codes).select(
        *key, "reason", "missing_codes"
    )


def rejected_cities(
    readings: DataFrame, required_codes: Sequence[str] = KNOWN_CODES
) -> DataFrame:
    """Return the cities excluded from a backfill, with diagnostic counts."""
    pair_key = ("observed_at", "category_code")
    count = F.col("count")
    # Grouping sets count readings per (time, code) pair and per cell in a single pass.
    groups = (
        readings.where(F.col("city").isNotNull())
        .groupingSets(
            [("city", *pair_key), ("city", *GRID_CELL_KEY)],
            "city",
            *pair_key,
            *GRID_CELL_KEY,
        )
        .count()
    )
    is_pair = F.col("observed_at").isNotNull()
    city_stats = groups.groupBy("city").agg(
        F.count_if(is_pair & (count > 1)).alias("repeated_pairs"),
        F.bit_or(code_bit(F.col("category_code"), KNOWN_CODES)).alias("codes"),
        F.sum(F.when(is_pair, count)).alias("readings"),
        F.count_if(~is_pair).alias("cells"),
    )
    flagged_df = city_stats.withColumn("repeated", F.col("repeated_pairs") > 0)
    return _with_omission_reason(flagged_df, required_codes).select(
        "city", "reason", "repeated_pairs", "missing_codes", "readings", "cells"
    )


def find_series_gaps(readings: DataFrame) -> DataFrame:
    """Find ranges of missing hours between consecutive observed hours, per cell and code."""
    series = HourlyGrid(*GRID_CELL_KEY, "category_code")
    current_ts = F.col("timestamp")
    next_ts = F.col("resumed")
    return (
        readings.select(
            *series.key, hour_start(F.col("observed_at")).alias("timestamp")
        )
        .distinct()
        .withColumn("resumed", F.lead(current_ts).over(series.ordered))
        .select(
            *series.key,
            plus_hours(current_ts, 1).alias("gap_start"),
            plus_hours(next_ts, -1).alias("gap_end"),
            (hours_between(current_ts, next_ts) - 1).alias("missing_hours"),
            (current_ts.cast("date") != next_ts.cast("date")).alias("crosses_midnight"),
        )
        .where(F.col("missing_hours") > 0)
    )


def reconcile_staging_with_facts(staging: DataFrame, star: StarSchema) -> DataFrame:
    """Check that each processed observation has exactly one fact, with its first staged value."""
    staged_df = deduplicate_observations(
        usable(validate_rows(staging.where("processed")))
    ).select(*OBSERVATION_KEY, F.col("measurement_value").alias("staged_value"))
    fact_stats = (
        star.readings()
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.count("*").alias("facts"), F.min("measurement_value").alias("fact_value")
        )
    )
    status = (
        F.when(F.col("facts") == 0, "missing")
        .when(F.col("facts") > 1, "repeated")
        .when(F.col("fact_value") == F.col("staged_value"), "equal")
        .otherwise("differs")
    )
    joined_df = staged_df.join(fact_stats, list(OBSERVATION_KEY), "left").fillna(
        {"facts": 0}
    )
    return joined_df.withColumn("status", status)


def audit_constraints(
    staging: DataFrame, star: StarSchema, features: DataFrame
) -> DataFrame:
    """Count each table's not-null, unique key and foreign key violations.

    Keys are nearly all distinct, so map-side aggregation would only fill the scan tasks' memory.
    The keys of a large table are therefore repartitioned first, into partitions of bounded size.
    """
    tables = dict(zip(schemas.WAREHOUSE_TABLES, (staging, *star, features)))
    checks = [
        *(_count_key_violations(spec, df) for spec, df in tables.items()),
        *(
            _count_natural_key_violations(spec, tables[spec], key)
            for spec, key in NATURAL_KEYS.items()
        ),
        _count_fact_violations(star),
    ]
    return reduce(DataFrame.union, checks)


def _count_violations(spec: TableSpec, groups: DataFrame, **rules: Column) -> DataFrame:
    """Sum each rule's count over `groups`, giving one row per rule even if there are no groups."""
    totals = groups.agg(
        *(F.zeroifnull(F.sum(count)).alias(rule) for rule, count in rules.items())
    )
    table_totals = totals.withColumn("table_name", F.lit(spec.name))
    return table_totals.unpivot("table_name", list(rules), "rule", "violations")


def _count_key_violations(spec: TableSpec, df: DataFrame) -> DataFrame:
    has_null_required = F.expr(
        " OR ".join(f"`{name}` IS NULL" for name in spec.required)
    )
    num_tasks = estimate_task_count(df.sparkSession, df.count())
    key_counts = (
        dealt(
            df.select(*spec.key, has_null_required.alias("unfilled")),
            spec.key,
            num_tasks,
        )
        .groupBy(*spec.key)
        .agg(F.count("*").alias("n"), F.count_if("unfilled").alias("bad"))
    )
    return _count_violations(
        spec, key_counts, null_required=F.col("bad"), repeated_key=F.col("n") - 1
    )


def _count_natural_key_violations(
    spec: TableSpec, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    is_versioned = "is_current" in df.columns
    is_current = F.col("is_current") if is_versioned else F.lit(True)
    key_counts = df.groupBy(*key).agg(F.count_if(is_current).alias("n"))
    rules = {"repeated_natural_key": F.greatest(F.col("n") - 1, F.lit(0))}
    if is_versioned:
        rules["no_current_row"] = (F.col("n") == 0).cast("long")
    return _count_violations(spec, key_counts, **rules)


def _count_fact_violations(star: StarSchema) -> DataFrame:
    # Natural keys are required columns, so a null one means that the dimension row is missing.
    key = ("base_date", "base_time", *GRID_CELL_KEY, "category_code")
    is_orphan = F.expr(" OR ".join(f"{name} IS NULL" for name in key))
    num_tasks = estimate_task_count(star.facts.sparkSession, star.facts.count())
    # Orphans can all share one null key, so salt them with the input partition id to avoid skew.
    salted_df = star.flatten().select(
        *key, F.when(is_orphan, F.spark_partition_id()).alias("read_by")
    )
    return _count_violations(
        schemas.FACTS,
        dealt(salted_df, salted_df.columns, num_tasks)
        .groupBy(*salted_df.columns)
        .count(),
        orphan=F.when(is_orphan, F.col("count")),
        repeated_observation=F.when(~is_orphan, F.col("count") - 1),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each column's data type, row count and null count, scanning each table once."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = (
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count_if(F.col(column).isNull()).alias("null_count"),
            )
            for column, data_type in df.dtypes
        )
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return reduce(
        DataFrame.union,
        (profile_table(table_name, df) for table_name, df in tables.items()),
    )
