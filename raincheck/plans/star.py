"""A star schema container that supports denormalization, id lookups and deduplication.

No join here forces a broadcast. The location dimension grows with the data, and any dimension may
contain duplicates, so Spark broadcasts one only if its measured size allows and otherwise shuffles,
splitting skewed partitions adaptively.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.functions import clock
from raincheck.schemas import FACTS
from raincheck.weather import GRID_CELL_KEY, PLACE_ATTRIBUTES

FLAT_COLUMNS = (
    "measurement_value",
    *("base_date", "year", "month", "day", "day_of_week", "is_holiday"),
    *("base_time", "hour"),
    *("category_code", "category_description", "unit"),
    *GRID_CELL_KEY,
    *PLACE_ATTRIBUTES,
)

MAX_LISTED_DATES = 2_000


class StarSchema(NamedTuple):
    """The fact table and its four dimensions."""

    facts: DataFrame
    dates: DataFrame
    times: DataFrame
    locations: DataFrame
    categories: DataFrame

    def flatten(self) -> DataFrame:
        """Denormalize every fact with its stored dimension attributes, null for unmatched ids."""
        return self.joined("left").select(*FLAT_COLUMNS)

    def joined(self, how: str = "inner") -> DataFrame:
        """Join the facts to all four dimensions, including non-current dimension rows."""
        return (
            self.facts.join(self.dates, "date_id", how)
            .join(self.times, "time_id", how)
            .join(self.categories, "category_id", how)
            .join(self.locations, "location_id", how)
        )

    def readings(self) -> DataFrame:
        """Return the facts that match all four dimensions and have a valid observation time."""
        minute = clock.minute_of_day(F.col("base_time"))
        times = self.times.select("time_id", minute.alias("minute")).dropna()
        return (
            self._replace(times=times)
            .joined()
            .select(
                clock.timestamp_at_minute(F.col("base_date"), F.col("minute")).alias(
                    "observed_at"
                ),
                *GRID_CELL_KEY,
                "category_code",
                "measurement_value",
                *PLACE_ATTRIBUTES,
                "base_date",
                "is_holiday",
                *FACTS.key,
            )
        )

    def on_dates(self, condition: Column) -> StarSchema:
        """Filter the star schema to the date dimension rows that match `condition`.

        Facts are filtered by the matching ids, or by their range if duplicates in the dimension
        leave too many for an IN list. That predicate is pushed down to the scan, which prunes
        other dates' partitions and row groups.
        """
        dates = self.dates.where(condition)
        date_id = F.col("date_id")
        ids = [row.date_id for row in dates.select(date_id).take(MAX_LISTED_DATES + 1)]
        if len(ids) <= MAX_LISTED_DATES:
            fact_filter = date_id.isin(ids)
        else:
            fact_filter = date_id.between(
                *dates.agg(F.min(date_id), F.max(date_id)).first()
            )
        return self._replace(facts=self.facts.where(fact_filter), dates=dates)

    def readings_between(self, first: datetime, last: datetime) -> DataFrame:
        """Return the readings observed between `first` and `last`, inclusive."""
        filtered_star = self.on_dates(
            F.col("base_date").between(first.date(), last.date())
        )
        in_range = F.col("observed_at").between(
            clock.wall_clock(first), clock.wall_clock(last)
        )
        return filtered_star.readings().where(in_range)

    def compacted(self) -> StarSchema:
        """Deduplicate each dimension, keeping the row with the smallest id.

        Fact foreign keys are remapped to the retained ids. Facts that then share all four ids
        are merged, keeping the first written value, and `merged` counts them.
        """
        times = self.times.withColumn("_padded", clock.pad_time(F.col("base_time")))
        dedup_results = [
            _deduplicate_dimension(self.dates, "date_id", ["base_date"]),
            _deduplicate_dimension(times, "time_id", ["_padded"]),
            _deduplicate_dimension(self.locations, "location_id"),
            _deduplicate_dimension(self.categories, "category_id"),
        ]
        facts = self.facts.withColumn("_written", F.struct(*FACTS.key))
        for id_column, (_, id_mapping) in zip(FACTS.key, dedup_results):
            facts = (
                facts.join(id_mapping, id_column, "left")
                .withColumn(id_column, F.coalesce("_kept_id", id_column))
                .drop("_kept_id")
            )
        facts = facts.groupBy(*FACTS.key).agg(
            F.min_by("measurement_value", "_written").alias("measurement_value"),
            F.count("*").alias("merged"),
        )
        return StarSchema(
            facts, *(dimension.drop("_padded") for dimension, _ in dedup_results)
        )


def filter_current_rows(dimension: DataFrame) -> DataFrame:
    """Return the current rows of a versioned dimension."""
    return dimension.where("is_current")


def _deduplicate_dimension(
    dimension: DataFrame, id_column: str, dedup_columns: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated dimension and a mapping from each removed id to its `_kept_id`.

    Duplicates match on `dedup_columns` or, if versioned, on all but the id and effective date.
    """
    is_versioned = dedup_columns is None
    if is_versioned:
        dedup_columns = [
            name
            for name in dimension.columns
            if name not in (id_column, "effective_date")
        ]
    df = dimension.withColumn("_twins", F.struct(*dedup_columns))
    min_effective_date = F.min("effective_date") if is_versioned else F.lit(None)
    canonical_ids = df.groupBy("_twins").agg(
        F.min(id_column).alias("_kept_id"), min_effective_date.alias("_since")
    )
    df = df.join(canonical_ids, "_twins")
    if is_versioned:
        df = df.withColumn("effective_date", F.col("_since"))
    is_canonical = F.col(id_column) == F.col("_kept_id")
    id_mapping = df.where(~is_canonical).select(id_column, "_kept_id")
    return df.where(is_canonical).select(*dimension.columns), id_mapping
