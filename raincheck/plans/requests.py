"""Scoring requests in `{"columns": [...], "data": [[...], ...]}` form, and their responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.functions.clock import parse_timestamp, timestamp_text
from raincheck.functions.evaluation import with_columns_evaluated_once
from raincheck.functions.json import with_parsed_json
from raincheck.functions.numeric import is_finite, parse_number, rmse
from raincheck.plans.lifecycle import passes_gate
from raincheck.weather import FEATURE_VALUE_COLUMNS, LABEL, LOG_LABEL

JSON = "application/json"
REQUIRED_COLUMNS = ("timestamp", "city", *FEATURE_VALUE_COLUMNS)


def parse_requests(captures: DataFrame) -> DataFrame:
    """Parse each request into one row with its `captures` count, `data` and column positions.

    `reason` is null for accepted requests, and `data` is null for rejected ones. Duplicate
    captures of a request are merged before the shuffle and before any parsing.
    """
    requests = captures.groupBy("request_id").agg(
        *(F.first(name).alias(name) for name in ("city", "content_type", "body")),
        F.count("*").alias("captures"),
    )
    has_json_content_type = F.col("content_type").eqNullSafe(JSON)
    parsed_df = with_parsed_json(
        requests,
        F.when(has_json_content_type, F.col("body")),
        "columns ARRAY<STRING>, data ARRAY<ARRAY<STRING>>",
    )
    columns = F.col("document.columns")
    data = F.col("document.data")
    required_columns = F.lit(list(REQUIRED_COLUMNS))
    matched_columns = F.filter(
        columns, lambda name: F.array_contains(required_columns, name)
    )
    reason = (
        F.when(~has_json_content_type, "content_type")
        .when(~F.col("fits") | columns.isNull() | data.isNull(), "not_json")
        .when(F.exists(data, lambda row: row.isNull()), "not_json")
        .when(
            F.sort_array(matched_columns) != F.sort_array(required_columns), "columns"
        )
        .when(F.exists(data, lambda row: F.size(row) != F.size(columns)), "ragged")
    )
    positions = F.transform(
        required_columns, lambda name: F.array_position(columns, name).cast("int") - 1
    )
    return with_columns_evaluated_once(
        parsed_df, reason=reason, places=positions
    ).select(
        *requests.columns,
        "reason",
        "places",
        F.when(F.col("reason").isNull(), data).alias("data"),
    )


def _parse_data_row(raw_row: Column) -> dict[str, Column]:
    """Parse a data row into its city, timestamp and numeric values (in feature table order)."""
    timestamp, city, *numbers = (
        raw_row[F.col("places")[n]] for n in range(len(REQUIRED_COLUMNS))
    )
    return {
        "row_city": city,
        "timestamp": parse_timestamp(timestamp),
        "numbers": F.array(*map(parse_number, numbers)),
    }


def _row_reject_reason(row_city: Column, timestamp: Column, numbers: Column) -> Column:
    """Return the reason a data row cannot be scored, or null if it is valid."""
    return (
        F.when(~(row_city == F.col("city")).eqNullSafe(True), "other_city")
        .when(timestamp.isNull(), "bad_timestamp")
        .when(~F.forall(numbers, is_finite), "bad_value")
    )


def explode_request_rows(parsed_df: DataFrame) -> DataFrame:
    """Explode accepted requests into typed data rows.

    `reason` is null if the row can be scored; otherwise `sent` holds its raw values.
    """
    exploded_df = parsed_df.select(
        "request_id", "city", "places", F.posexplode("data").alias("row_pos", "sent")
    )
    parsed_columns = _parse_data_row(F.col("sent"))
    validated_df = with_columns_evaluated_once(
        exploded_df, **parsed_columns
    ).withColumn("reason", _row_reject_reason(*map(F.col, parsed_columns)))
    return validated_df.selectExpr(
        "request_id",
        "row_pos",
        "timestamp",
        "city",
        *(f"numbers[{n}] AS {name}" for n, name in enumerate(FEATURE_VALUE_COLUMNS)),
        "reason",
        "if(reason IS NULL, NULL, sent) AS sent",
    )


def get_scorable_rows(df: DataFrame) -> DataFrame:
    """Return the valid rows from `explode_request_rows`, adding the model's log-scale label."""
    valid_df = df.where(F.col("reason").isNull()).drop("reason", "sent")
    return valid_df.withColumn(LOG_LABEL, F.log1p(LABEL))


def get_unscorable_rows(df: DataFrame) -> DataFrame:
    """Return the rejected rows from `explode_request_rows`, with their reasons and raw values."""
    return df.where(F.col("reason").isNotNull()).select(
        "request_id", "row_pos", "reason", "sent"
    )


def validate_requests(parsed_df: DataFrame) -> DataFrame:
    """Add a `reason` to requests with no scorable row, and keep `body` only for rejected requests.

    The check short-circuits at the first scorable row, so it reads few rows of most requests.
    """
    has_scorable_row = F.exists(
        "data", lambda raw_row: _row_reject_reason(**_parse_data_row(raw_row)).isNull()
    )
    validated_df = with_columns_evaluated_once(
        parsed_df, reason=F.coalesce("reason", F.when(~has_scorable_row, "no_rows"))
    )
    return validated_df.withColumn(
        "body", F.when(F.col("reason").isNotNull(), F.col("body"))
    )


def refused_requests(validated_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation."""
    return validated_df.where(F.col("reason").isNotNull()).drop("places", "data")


def responses(scored_df: DataFrame) -> DataFrame:
    """Build one response per request from its rows scored with `y_pred`.

    Predicted and actual delays are both in hours and in request row order. Each collected group
    is bounded by the size of the single request body that it came from.
    """
    row = F.struct("row_pos", "timestamp", "y_pred", F.col(LABEL).alias("y_true"))
    grouped_df = scored_df.groupBy("request_id", "city").agg(
        F.sort_array(F.collect_list(row)).alias("rows")
    )
    time = timestamp_text(F.col("rows")[0]["timestamp"])
    return grouped_df.select(
        "request_id", "city", time.alias("time"), "rows.y_pred", "rows.y_true"
    )


def response_json() -> Column:
    """Serialize a response to the JSON that the caller receives."""
    return F.to_json(F.struct("y_pred", "y_true", "time"))


def compute_serving_errors(scored_df: DataFrame) -> DataFrame:
    """Compute prediction error metrics per city and date of the scored rows.

    `persistence_rmse` is the baseline error of predicting the previous hour's delay, which a
    deployed model should beat. `passed` indicates whether the day would pass the error gate.
    """
    predicted, actual = F.col("y_pred"), F.col(LABEL)
    return (
        scored_df.groupBy("city", F.col("timestamp").cast("date").alias("base_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg(predicted - actual).alias("bias"),
            rmse(predicted, actual).alias("rmse"),
            rmse(F.col(f"{LABEL}_lag1"), actual).alias("persistence_rmse"),
        )
        .withColumn("passed", passes_gate())
    )
