"""Parse, validate and report on staging rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincheck.functions import clock
from raincheck.functions.evaluation import with_columns_evaluated_once
from raincheck.functions.items import parse_item_fields
from raincheck.functions.numeric import parse_measurement
from raincheck.operators.keys import first_per_key
from raincheck.operators.series import (
    OrderedSeries,
    aggregate_over_key,
    previous_non_null,
    whole,
)
from raincheck.runtime.scratch import materialize
from raincheck.runtime.session import estimate_task_count
from raincheck.weather import (
    GRID_CELL_KEY,
    KNOWN_CODES,
    LOOKBACK_HOURS,
    OBSERVATION_KEY,
)

USABLE = "usable"

# A task may buffer all its input rows for a shuffle, and parsed rows compress so well that a
# split of large files holds tens of millions. By default, a split has at most 32 small files.
PARSED_ROWS_PER_FILE = 125_000


def observation_time() -> Column:
    """Combine `base_date` and `base_time` into a timestamp, or null if the time is invalid."""
    return clock.timestamp_at_minute(
        F.col("base_date"), clock.minute_of_day(F.col("base_time"))
    )


def with_item_fields(staging: DataFrame) -> DataFrame:
    """Add the item's `category` and `obsr_value` as strings, null if missing from `raw_json`."""
    parsed_df = staging.withColumn(
        "_item", parse_item_fields(F.col("raw_json"), "category", "obsrValue")
    )
    extracted_df = with_columns_evaluated_once(
        parsed_df, category=F.col("_item.category"), obsr_value=F.col("_item.obsrValue")
    )
    return extracted_df.drop("_item")


def validate_rows(staging: DataFrame) -> DataFrame:
    """Add `observed_at`, `category`, `measurement_value` and a `verdict`.

    `verdict` is `usable` or the row's first rejection reason. Only rejected rows keep their
    `raw_json`, so the result is narrow enough to cache or store.
    """
    typed_df = with_columns_evaluated_once(
        with_item_fields(staging),
        observed_at=observation_time(),
        measurement_value=parse_measurement(F.col("obsr_value")),
    )
    status = (
        F.when(F.col("nx").isNull() | F.col("ny").isNull(), "no_cell")
        .when(F.col("observed_at").isNull(), "bad_time")
        .when(
            ~F.col("category").isin(*KNOWN_CODES).eqNullSafe(True), "unknown_category"
        )
        .when(F.col("measurement_value").isNull(), "bad_value")
        .otherwise(USABLE)
    )
    rejected_json = F.when(F.col("verdict") != USABLE, F.col("raw_json"))
    return (
        typed_df.withColumn("verdict", status)
        .withColumn("raw_json", rejected_json)
        .drop("obsr_value")
    )


def usable(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the key, `staging_id`, value and `extra_columns` of rows that pass `validate_rows`."""
    return (
        validated_df.where(F.col("verdict") == USABLE)
        .withColumnRenamed("category", "category_code")
        .select(*OBSERVATION_KEY, "staging_id", "measurement_value", *extra_columns)
    )


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Keep the first staged row for each observation key."""
    return first_per_key(observations, OBSERVATION_KEY, "staging_id")


def is_timely() -> Column:
    """Return true if the row arrived within the hourly feature job's lookback window."""
    lookback_start = clock.plus_hours(
        clock.local_hour(F.col("load_timestamp")), -LOOKBACK_HOURS
    )
    return F.coalesce(F.col("observed_at") >= lookback_start, F.lit(False))


def backlog(staging: DataFrame) -> DataFrame:
    """Report status counts and the oldest pending load time per cell and date with pending rows."""
    processed = F.col("processed")
    pending_id = F.when(~processed, F.col("staging_id"))
    return (
        staging.groupBy(*GRID_CELL_KEY, "base_date")
        .agg(
            F.count(pending_id).alias("pending"),
            F.count_if(processed).alias("done"),
            F.count_if(processed.isNull()).alias("unflagged"),
            F.min(pending_id).alias("first_id"),
            F.max(pending_id).alias("last_id"),
            F.min(F.when(~processed, F.col("load_timestamp"))).alias("waiting_since"),
        )
        .where(F.col("pending") > 0)
    )


def conflicting_replays(staging: DataFrame) -> DataFrame:
    """Find observations staged with conflicting values, of which a load keeps only the first.

    Items are parsed once and materialized as narrow rows. Observations whose duplicates all agree
    are filtered out during the ordered scan, so only conflicts use memory in the aggregates.
    """
    value = F.col("measurement_value")
    observations = materialize(
        usable(validate_rows(staging)), maxRecordsPerFile=PARSED_ROWS_PER_FILE
    )
    num_tasks = estimate_task_count(staging.sparkSession, staging.count())
    return (
        OrderedSeries.of(observations, OBSERVATION_KEY, ["staging_id"], tasks=num_tasks)
        .scan(
            before=previous_non_null(value),
            lowest=aggregate_over_key(F.min, value),
            highest=aggregate_over_key(F.max, value),
        )
        .where(F.col("lowest") < F.col("highest"))
        .summarize(_find_conflicts)
    )


def _find_conflicts(copies: DataFrame) -> DataFrame:
    """Summarize observations with conflicting values; `before` holds each row's previous value."""
    value = F.col("measurement_value")
    value_stats = copies.groupBy(*OBSERVATION_KEY, value).agg(
        F.count("*").alias("copies"),
        F.min("staging_id").alias("first_id"),
        F.max("staging_id").alias("last_id"),
        F.count_if(value != F.col("before")).alias("changes"),
    )
    return (
        value_stats.groupBy(*OBSERVATION_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("distinct_values"),
            F.min_by(value, "first_id").alias("kept_value"),
            F.max_by(value, "last_id").alias("newest_value"),
            F.sum("changes").alias("changes"),
        )
        .where(F.col("distinct_values") > 1)
    )


def late_arrivals(staging: DataFrame) -> DataFrame:
    """Report ingestion latency per cell, in minutes from observation time to first staging.

    The percentiles are exact. They are computed from a histogram with one row per distinct
    latency, so a cell with very many observations is never sorted row by row.
    """
    arrival_time = clock.to_local(F.col("load_timestamp"))
    histogram = (
        deduplicate_observations(usable(validate_rows(staging), "load_timestamp"))
        .where(arrival_time.isNotNull())
        .groupBy(
            *GRID_CELL_KEY,
            clock.minutes_between(F.col("observed_at"), arrival_time).alias("minutes"),
        )
        .agg(F.count("*").alias("rows"), F.count_if(~is_timely()).alias("untimely"))
    )
    cell_window = Window.partitionBy(*GRID_CELL_KEY).orderBy("minutes")
    ranked_df = histogram.withColumns(
        {
            "rank": F.sum("rows").over(cell_window),
            "total": F.sum("rows").over(whole(cell_window)),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("rank") * 100 >= F.col("total") * percent, F.col("minutes"))
        )

    return ranked_df.groupBy(*GRID_CELL_KEY).agg(
        F.sum("rows").alias("observations"),
        percentile(50).alias("median_minutes"),
        percentile(95).alias("p95_minutes"),
        F.max("minutes").alias("max_minutes"),
        F.sum("untimely").alias("beyond_lookback"),
    )


def estimate_distinct_counts(staging: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count usable rows and estimate distinct cells and observations, per date and overall.

    Only HyperLogLog sketches are shuffled, and the overall row merges the daily sketches. The
    default sketch size has a standard error of 0.8%.
    """

    def build_sketch(*columns: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*columns), sketch_bits)

    daily_sketches = (
        usable(validate_rows(staging), "base_date")
        .groupBy("base_date")
        .agg(
            F.count("*").alias("row_count"),
            build_sketch(*GRID_CELL_KEY).alias("cells"),
            build_sketch(*OBSERVATION_KEY).alias("observations"),
        )
    )
    periods = F.array(F.col("base_date").cast("string"), F.lit("all"))
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("cells")).alias("cells"),
            F.hll_sketch_estimate(F.hll_union_agg("observations")).alias(
                "observations"
            ),
        )
    )


def as_sql_text(staging: DataFrame) -> DataFrame:
    """Format staging rows for SQL literals: times as strings, single quotes in the JSON escaped."""
    return staging.select(
        "staging_id",
        F.replace("raw_json", F.lit("'"), F.lit("''")).alias("escaped_json"),
        F.col("base_date").cast("string"),
        "base_time",
        *GRID_CELL_KEY,
        clock.timestamp_text(F.col("load_timestamp")).alias("load_timestamp"),
    )
