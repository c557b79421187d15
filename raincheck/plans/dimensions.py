"""Incremental dimension rows from a staging batch, and SCD Type 2 location versioning.

A dimension gains one row per natural key that has no current row, so loads are idempotent.
The keys of all dimensions are extracted in one pass, with partial aggregation before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce
from itertools import chain, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.functions.calendar import bool_to_text, weekday_name
from raincheck.functions.clock import valid_time
from raincheck.operators.keys import (
    first_per_key,
    get_max_id,
    new_rows,
    with_sequential_ids,
)
from raincheck.plans.star import StarSchema, filter_current_rows
from raincheck.schemas import (
    DIM_CATEGORY,
    DIM_DATE,
    DIM_LOCATION,
    DIM_TIME,
    FACTS,
    TableSpec,
)
from raincheck.weather import GRID_CELL_KEY, MEASURES, PLACE_ATTRIBUTES, UNKNOWN

NATURAL_KEYS = {
    DIM_DATE: ("base_date",),
    DIM_TIME: ("base_time",),
    DIM_LOCATION: GRID_CELL_KEY,
    DIM_CATEGORY: ("category_code",),
}


def deduplicate_sites(sites: DataFrame) -> DataFrame:
    """Return the first entry for each grid cell, with its attributes in the `site` struct."""
    entries_df = sites.dropna(subset=list(GRID_CELL_KEY)).select(
        *GRID_CELL_KEY, "entry_id", F.struct(*PLACE_ATTRIBUTES).alias("site")
    )
    return first_per_key(entries_df, GRID_CELL_KEY, "entry_id").drop("entry_id")


def with_holiday_flag(
    df: DataFrame, holidays: DataFrame, date_col: str = "base_date"
) -> DataFrame:
    """Add `is_holiday` as the string TRUE or FALSE."""
    holiday_dates_df = holidays.select("holiday_date").distinct()
    return (
        df.join(
            holiday_dates_df,
            F.col(date_col).cast("date") == F.col("holiday_date"),
            "left",
        )
        .withColumn("is_holiday", bool_to_text(F.col("holiday_date").isNotNull()))
        .drop("holiday_date")
    )


def get_stored_keys(dimensions: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return `dimension`, natural key, `stored_id` and `id` for every row of the given dimensions.

    `id` is null for non-current rows. Times are zero-padded, so 900 and 0900 match.
    """

    def select_keys(spec: TableSpec, df: DataFrame) -> DataFrame:
        is_current = (
            F.col("is_current") if "is_current" in spec.columns else F.lit(True)
        )
        return df.select(
            F.lit(spec.name).alias("dimension"),
            *map(_normalize_key_column, NATURAL_KEYS[spec]),
            F.col(spec.key[0]).alias("stored_id"),
            F.when(is_current, F.col(spec.key[0])).alias("id"),
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        starmap(select_keys, dimensions.items()),
    )


def match_natural_keys(
    batch: DataFrame, dimensions: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Return one row per stored or incoming natural key across all the given dimensions.

    A key `is_new` if it is in the batch and has no current row; its `effective_date` is then that
    of its earliest row. Only known provider codes in the batch's `category` column are included.
    """
    grouping_sets = [NATURAL_KEYS[spec] for spec in dimensions]
    key_cols = list(chain(*grouping_sets))
    earliest_date = F.min("effective_date").alias("effective_date")
    df = batch.withColumnRenamed("category", "category_code")
    df = df.select(*key_cols, F.col("base_date").alias("effective_date"))
    batch_keys_df = df.groupingSets(grouping_sets, *key_cols).agg(earliest_date)
    batch_keys_df = batch_keys_df.select(
        *map(_normalize_key_column, key_cols), "effective_date"
    )

    def tag_dimension(spec: TableSpec) -> Column:
        required_cols = [
            *NATURAL_KEYS[spec],
            *{"effective_date"}.intersection(spec.columns),
        ]
        is_complete = F.expr(
            " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
        )
        is_known = (
            F.col("category_code").isin(*MEASURES)
            if spec == DIM_CATEGORY
            else F.lit(True)
        )
        return F.when(is_complete & is_known, spec.name)

    tagged_df = batch_keys_df.withColumns(
        {"dimension": F.coalesce(*map(tag_dimension, dimensions)), "seen": F.lit(1)}
    )
    return (
        tagged_df.where(F.col("dimension").isNotNull())
        .unionByName(get_stored_keys(dimensions), allowMissingColumns=True)
        .groupBy("dimension", *key_cols)
        .agg(
            earliest_date,
            *(F.max(name).alias(name) for name in ("stored_id", "id", "seen")),
        )
        .withColumn("is_new", F.col("seen").isNotNull() & F.col("id").isNull())
    )


def _normalize_key_column(name: str) -> Column:
    return (valid_time(F.col(name)) if name == "base_time" else F.col(name)).alias(name)


def with_dimension_attributes(
    spec: TableSpec, keys_df: DataFrame, sites: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add dimension attributes to new keys, using UNKNOWN for grid cells missing from `sites`."""
    if spec == DIM_DATE:
        return with_holiday_flag(keys_df, holidays).withColumns(
            {
                "year": F.year("base_date"),
                "month": F.month("base_date"),
                "day": F.dayofmonth("base_date"),
                "day_of_week": weekday_name(F.col("base_date")),
            }
        )
    if spec == DIM_TIME:
        return keys_df.withColumn(
            "hour", F.col("base_time").substr(1, 2).cast("smallint")
        )
    if spec == DIM_LOCATION:
        site = F.col("site")
        cells_df = keys_df.join(deduplicate_sites(sites), list(GRID_CELL_KEY), "left")
        attributes = {
            a: F.when(site.isNull(), UNKNOWN).otherwise(site[a])
            for a in PLACE_ATTRIBUTES
        }
        return _mark_as_current(cells_df.withColumns(attributes))
    measure_lookup = F.map_from_arrays(
        F.lit(list(MEASURES)), F.lit([list(m) for m in MEASURES.values()])
    )
    measure = measure_lookup[F.col("category_code")]
    return _mark_as_current(
        keys_df.withColumns({"category_description": measure[0], "unit": measure[1]})
    )


def get_current_ids(star: StarSchema) -> DataFrame:
    """Return each natural key in the star schema with the highest `id` among its current rows."""
    keys_df = get_stored_keys(dict(zip(NATURAL_KEYS, star[1:])))
    return keys_df.groupBy("dimension", *chain(*NATURAL_KEYS.values())).agg(
        F.max("id").alias("id")
    )


def with_surrogate_ids(observations: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Add the four surrogate keys from a `get_current_ids`-style lookup, or nulls if unmatched."""
    observed_at = F.col("observed_at")
    base_time = F.lpad(
        (F.hour(observed_at) * 100 + F.minute(observed_at)).cast("string"), 4, "0"
    )
    df = observations.withColumns(
        {"base_date": observed_at.cast("date"), "base_time": base_time}
    )
    for spec, key_cols in NATURAL_KEYS.items():
        lookup_df = ids_df.where(F.col("dimension") == spec.name).select(
            *key_cols, F.col("id").alias(*spec.key)
        )
        df = df.join(lookup_df, list(key_cols), "left")
    return df.select(*observations.columns, *FACTS.key)


def _mark_as_current(df: DataFrame) -> DataFrame:
    null_date = F.lit(None).cast("date")
    return df.withColumns({"expiration_date": null_date, "is_current": F.lit(True)})


def merge_location_versions(
    existing_df: DataFrame, sites: DataFrame, as_of_date: date
) -> DataFrame:
    """Merge the site list into the location dimension (SCD Type 2), effective `as_of_date`.

    Current rows that differ from the list are expired, then a new version is added for every
    listed cell without a current row. `change` is `kept`, `closed` or `added`.
    """
    source_df = deduplicate_sites(sites)
    site = F.col("site")
    is_outdated = (
        F.col("is_current") & site.isNotNull() & (site != F.struct(*PLACE_ATTRIBUTES))
    )
    updated_df = (
        existing_df.join(source_df, list(GRID_CELL_KEY), "left")
        .withColumns(
            {
                "expiration_date": F.when(is_outdated, as_of_date).otherwise(
                    F.col("expiration_date")
                ),
                "is_current": F.col("is_current") & ~is_outdated,
                "change": F.when(is_outdated, "closed").otherwise("kept"),
            }
        )
        .select(*existing_df.columns, "change")
    )
    inserts_df = new_rows(
        source_df, filter_current_rows(updated_df), GRID_CELL_KEY
    ).select(
        *GRID_CELL_KEY,
        "site.*",
        F.lit(as_of_date).alias("effective_date"),
        F.lit("added").alias("change"),
    )
    max_id = get_max_id(existing_df, "location_id")
    return updated_df.unionByName(
        with_sequential_ids(
            _mark_as_current(inserts_df), "location_id", GRID_CELL_KEY, max_id
        )
    )
