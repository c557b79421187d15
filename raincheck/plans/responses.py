"""Parse and validate the provider's JSON responses and extract their items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.functions.clock import (
    format_compact_date,
    format_compact_hour,
    parse_compact_date,
    to_local,
)
from raincheck.functions.evaluation import with_columns_evaluated_once
from raincheck.functions.items import parse_item_fields
from raincheck.functions.json import (
    STRICT_JSON_OPTIONS,
    restore_numbers,
    escape_numbers,
    with_parsed_json,
)
from raincheck.functions.numeric import parse_number

# Items are read as strings first, so that unknown fields are preserved in `raw_json`.
BODY_FIELDS = """response STRUCT<
    header: STRUCT<resultCode: STRING>,
    body: STRUCT<items: STRUCT<item: ARRAY<STRING>>, totalCount: STRING>>"""
ITEM_KEY_FIELDS = "baseDate STRING, baseTime STRING, nx STRING, ny STRING"

HTTP_OK = 200


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the body's `items` (JSON strings), `result_code` and `total_count`, and a `reason`.

    `reason` is null for a valid response: status 200 and strict JSON with at least one item. The
    provider's own result code is reported but does not affect validation.
    """
    status = F.col("http_status")
    response = F.col("document.response")
    items = response["body"]["items"]["item"]
    total_count = parse_number(restore_numbers(response["body"]["totalCount"]))
    reason = (
        F.when(status.isNull(), "timeout")
        .when(status != HTTP_OK, "http_error")
        .when(~F.col("is_json"), "not_json")
        .when(items.isNull() | (F.size(items) == 0), "no_items")
    )
    body = F.when(status == HTTP_OK, escape_numbers(F.col("body")))
    return with_parsed_json(responses, body, BODY_FIELDS).select(
        *responses.columns,
        F.transform(items, restore_numbers).alias("items"),
        restore_numbers(response["header"]["resultCode"]).alias("result_code"),
        F.when(total_count == F.rint(total_count), total_count.try_cast("int")).alias(
            "total_count"
        ),
        reason.alias("reason"),
    )


def check_responses(responses: DataFrame) -> DataFrame:
    """Prepare each response's `items` for staging, with a `reason` if it cannot be fully staged.

    Items without a valid date cannot be staged and are counted in `bad_items`. `body` is kept
    only for responses with a reason.
    """

    def build_item_struct(raw_json: Column, item: Column) -> Column:
        return F.struct(
            raw_json.alias("raw_json"),
            parse_compact_date(item["baseDate"]).alias("base_date"),
            item["baseTime"].alias("base_time"),
        )

    parsed_df = parse_responses(responses).withColumnRenamed("items", "texts")
    fields = F.transform(
        "texts", lambda raw_json: parse_item_fields(raw_json, "baseDate", "baseTime")
    )
    typed_df = with_columns_evaluated_once(
        parsed_df, items=F.zip_with("texts", fields, build_item_struct)
    )
    bad_item_count = F.zeroifnull(
        F.array_size(F.filter("items", lambda item: item["base_date"].isNull()))
    )
    reason = F.coalesce("reason", F.when(bad_item_count > 0, "bad_item"))
    return typed_df.select(
        "response_id",
        "nx",
        "ny",
        "requested_at",
        reason.alias("reason"),
        bad_item_count.alias("bad_items"),
        F.when(reason.isNotNull(), F.col("body")).alias("body"),
        "items",
    )


def explode_response_items(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode to one row per item, with the item's date and time and the request's grid cell."""
    exploded_df = validated_df.select("*", F.posexplode("items").alias("item_pos", "i"))
    return exploded_df.select(
        "response_id", "item_pos", "i.*", "nx", "ny", *extra_columns
    )


def faulty_responses(validated_df: DataFrame) -> DataFrame:
    """Return the responses that cannot be fully staged, with the reason and the raw body."""
    return validated_df.where(F.col("reason").isNotNull()).drop("items")


def check_response_consistency(parsed_df: DataFrame) -> DataFrame:
    """Audit valid responses for what staging doesn't check: result code, paging, cell and hour."""

    def is_cell_mismatch(item: Column) -> Column:
        nx_matches, ny_matches = (
            parse_number(item[axis]).eqNullSafe(F.col(axis)) for axis in ("nx", "ny")
        )
        return ~(nx_matches & ny_matches)

    def is_hour_mismatch(item: Column) -> Column:
        padded_time = F.when(
            F.length(item["baseTime"]).between(1, 4), F.lpad(item["baseTime"], 4, "0")
        )
        return ~(
            item["baseDate"].eqNullSafe(F.col("date"))
            & padded_time.eqNullSafe(F.col("hour"))
        )

    request_time = to_local(F.col("requested_at"))
    item_count = F.size("fields")
    valid_df = with_columns_evaluated_once(
        parsed_df.where(F.col("reason").isNull()),
        fields=F.transform(
            "items",
            lambda raw_json: F.from_json(
                raw_json, ITEM_KEY_FIELDS, STRICT_JSON_OPTIONS
            ),
        ),
        date=format_compact_date(request_time),
        hour=format_compact_hour(request_time),
    )
    return valid_df.select(
        "response_id",
        "result_code",
        "total_count",
        item_count.alias("item_count"),
        F.coalesce(F.col("total_count") > item_count, F.lit(False)).alias("cut_off"),
        F.size(F.filter("fields", is_cell_mismatch)).alias("other_cell"),
        F.size(F.filter("fields", is_hour_mismatch)).alias("other_hour"),
    )
