"""As-of (point-in-time) join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.operators.series import OrderedSeries, previous_non_null


def asof_join(
    df: DataFrame,
    changes_df: DataFrame,
    join_keys: Sequence[str],
    row_order: tuple[str, str],
    change_order: tuple[str, str],
) -> DataFrame:
    """Join each row to the latest change for its key at or before the row's timestamp.

    `row_order` and `change_order` each name a time column and a unique ID used as a tiebreaker.
    Rows with no match, a null key or a null timestamp get nulls. Both sides are unioned and scanned
    once in order per key, which avoids generating all (row, change) pairs.
    """
    value_cols = [name for name in changes_df.columns if name not in join_keys]

    def to_events(
        side_df: DataFrame,
        order: tuple[str, str],
        rank: int,
        alias: str,
        columns: list[str],
    ):
        time_col, tiebreaker_col = order
        return side_df.select(
            *join_keys,
            F.col(time_col).alias("_time"),
            F.lit(rank).alias("_side"),
            F.col(tiebreaker_col).alias("_tie"),
            F.struct(*columns).alias(alias),
        )

    valid_changes_df = changes_df.dropna(subset=[*join_keys, change_order[0]])
    events_df = to_events(
        valid_changes_df, change_order, 0, "_change", value_cols
    ).unionByName(
        to_events(df, row_order, 1, "_row", df.columns), allowMissingColumns=True
    )
    series = OrderedSeries.of(events_df, join_keys, ["_time", "_side", "_tie"])
    matched_df = series.scan(_match=previous_non_null(F.col("_change"))).rows
    return matched_df.where(F.col("_side") == 1).select("_row.*", "_match.*")
