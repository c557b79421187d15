"""Test data builders. All locations, readings and runs are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from raincheck import schemas
from raincheck.schemas import TableSpec
from raincheck.weather import FEATURE_VALUE_COLUMNS, KNOWN_CODES

HOUR = timedelta(hours=1)

READINGS_SCHEMA = """city STRING, observed_at TIMESTAMP_NTZ, category_code STRING,
              measurement_value DECIMAL(10,2), nx INT, ny INT, admin_district_code STRING,
              sub_address STRING, is_holiday STRING"""


def at(day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a datetime in March 2025. The 3rd, 10th and 17th are Mondays."""
    return datetime(2025, 3, day, hour, minute)


def arrow_table(
    spec_or_ddl: TableSpec | str, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Missing columns are null."""
    ddl = spec_or_ddl if isinstance(spec_or_ddl, str) else spec_or_ddl.ddl
    schema = to_arrow_schema(StructType.fromDDL(ddl.replace(" NOT NULL", "")))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, spec_or_ddl: TableSpec | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    ddl = spec_or_ddl if isinstance(spec_or_ddl, str) else spec_or_ddl.ddl
    schema = StructType.fromDDL(ddl.replace(" NOT NULL", ""))
    return spark.createDataFrame(arrow_table(spec_or_ddl, rows), schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (tuple(row) for row in df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def item(category="T1H", value="6.4", day="20250313", time="0900", **overrides) -> dict:
    fields = {"baseDate": day, "baseTime": time, "category": category, "nx": 1, "ny": 1}
    return {**fields, "obsrValue": value, **overrides}


def body(items: object, **overrides) -> str:
    content = {
        "dataType": "JSON",
        "items": {"item": items},
        "totalCount": 8,
        **overrides,
    }
    return json.dumps({"response": {"header": {"resultCode": "00"}, "body": content}})


def response(response_id: int, text: str | None, **overrides) -> dict:
    defaults = {
        "fetch_id": response_id,
        "attempt": 1,
        "requested_at": at(13, 0, 10),
        "nx": 1,
        "ny": 1,
    }
    return {
        "response_id": response_id,
        **defaults,
        "http_status": 200,
        "body": text,
        **overrides,
    }


def hourly_responses(
    first_id: int, hours: Iterable[datetime], nx: int = 1
) -> list[dict]:
    """Build a complete response for each local hour, with values that vary by hour."""

    def build_response(response_id: int, hour: datetime) -> dict:
        time_fields = {"day": f"{hour:%Y%m%d}", "time": f"{hour:%H%M}"}
        items = [item(code, str(hour.hour % 3), **time_fields) for code in KNOWN_CODES]
        return response(
            response_id, body(items), nx=nx, requested_at=hour - 9 * HOUR + HOUR / 6
        )

    return [
        build_response(response_id, hour)
        for response_id, hour in enumerate(hours, first_id)
    ]


def staged(staging_id: int, category="T1H", value="6.4", **overrides) -> dict:
    return {
        "staging_id": staging_id,
        "raw_json": json.dumps(item(category, value)),
        "base_date": date(2025, 3, 13),
        "base_time": "0900",
        "nx": 1,
        "ny": 1,
        "load_timestamp": at(13, 0, 10),
        "processed": False,
        **overrides,
    }


def lookup_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Build a sites table with a duplicate entry for cell (1, 1) and a one-row holidays table."""
    sites = [(1, "01", "Aster", "Quay", 1, 1), (2, "02", "Birch", None, 2, 1)]
    sites.append((3, "09", "Aster listed again", "Quay", 1, 1))
    holidays = [(date(2025, 3, 13), "Kite day")]
    return create_df(spark, schemas.SITES, sites), create_df(
        spark, schemas.HOLIDAYS, holidays
    )


def observed(
    city: str | None, observed_at: datetime, nx: int = 1, **values: float | None
) -> list[dict]:
    """Build one reading per known code. Values default to 0; pass None to omit a code."""
    measures = {
        **dict.fromkeys(KNOWN_CODES, 0),
        **{k.upper(): v for k, v in values.items()},
    }
    common_fields = {"city": city, "observed_at": observed_at, "nx": nx, "ny": 1}
    return [
        {
            **common_fields,
            "category_code": code,
            "measurement_value": Decimal(f"{value:.2f}"),
        }
        for code, value in measures.items()
        if value is not None
    ]


def feature_rows(
    city: str, num_rows: int, start: datetime = at(3), noise: float = 0.1
) -> list[dict]:
    """Generate complete hourly feature rows whose delay depends on rain and frost, plus noise."""
    rng = random.Random(city)
    rows = []
    rain_history = [0.0, 0.0]
    delay_history = [0.0, 0.0]
    for n in range(num_rows):
        timestamp = start + n * HOUR
        rain_flag = float(rng.random() < 0.4)
        temperature = rng.uniform(-8, 12)
        delay = 0.75 * rain_flag + 0.5 * (temperature < 0) + rng.uniform(0, noise)
        angle = 2 * math.pi * timestamp.hour / 24
        time_features = (
            timestamp.day,
            timestamp.hour,
            math.sin(angle),
            math.cos(angle),
        )
        weekday_features = (int(timestamp.weekday() > 4), timestamp.weekday())
        weather_features = (
            rain_flag,
            rng.uniform(30, 90),
            2 * rain_flag,
            temperature,
            rng.uniform(0, 6),
        )
        values = (
            *time_features,
            *weekday_features,
            *weather_features,
            rain_history[-1],
            rain_history[-2],
            delay_history[-1],
            delay_history[-2],
            delay,
        )
        rows.append(
            {
                "timestamp": timestamp,
                "city": city,
                **dict(zip(FEATURE_VALUE_COLUMNS, values)),
            }
        )
        rain_history.append(rain_flag)
        delay_history.append(delay)
    return rows


def request_body(rows: list[dict], columns: list[str] | None = None) -> str:
    column_names = columns or ["timestamp", "city", *FEATURE_VALUE_COLUMNS]
    data = [[row.get(name) for name in column_names] for row in rows]
    return json.dumps({"columns": column_names, "index": [], "data": data}, default=str)


def request(
    request_id: int, text: str | None, city: str | None = "Aster", **overrides
) -> dict:
    defaults = {
        "received_at": at(9, 2, 30),
        "city": city,
        "content_type": "application/json",
    }
    return {"request_id": request_id, **defaults, "body": text, **overrides}


def event(event_id: int, kind: str = "run", city: str = "Aster", **overrides) -> dict:
    """Build a log event `event_id` hours into March 2025. Runs default to a passing RMSE."""
    common_fields = {
        "event_id": event_id,
        "event_time": at(1) + event_id * HOUR,
        "city": city,
    }
    run_fields = {
        "run_id": f"run{event_id}",
        "rmse": 0.2,
        "artifact_uri": f"models/{event_id}",
    }
    return {
        **common_fields,
        "event_type": kind,
        **(run_fields if kind == "run" else {}),
        **overrides,
    }


def leaf(value: float | None = 0.5) -> dict:
    return {"value": value}


def split(left: int | None = 1, right: int | None = 2, **overrides) -> dict:
    return {
        "feature": "t1h",
        "threshold": 0.0,
        "left_child": left,
        "right_child": right,
        **overrides,
    }


def upload(model_id: int, event_id: int, trees: list | None, **overrides) -> dict:
    """Build the model artifact record for the run event with ID `event_id`."""
    defaults = {
        "artifact_uri": f"models/{event_id}",
        "model_type": "random_forest_regressor",
    }
    return {"model_id": model_id, **defaults, "trees": trees, **overrides}
