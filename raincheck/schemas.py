"""Explicit schemas for the tables shared across jobs. Schemas are never inferred from files."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from raincheck.errors import SchemaError


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema and key columns.

    The table can be partitioned by a column (`partition_by`) or by the date of a timestamp
    column (`daily_by`).
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    partition_by: str | None = None
    daily_by: str | None = None
    file_format: str = "parquet"

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]

    def with_columns(self, ddl: str) -> TableSpec:
        """Return a copy with extra columns, which read as null from files that lack them."""
        return replace(self, ddl=f"{self.ddl}, {ddl}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to the declared types."""
        require_columns(df, self.columns)
        return df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a `SchemaError` listing any `columns` that are missing from `df`."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")


RESPONSES = TableSpec(
    "api_responses",
    """response_id BIGINT NOT NULL, fetch_id BIGINT NOT NULL, attempt INT NOT NULL,
       requested_at TIMESTAMP_NTZ NOT NULL, nx INT NOT NULL, ny INT NOT NULL,
       http_status INT, body STRING""",
    key=("response_id",),
)

STAGING = TableSpec(
    "staging_weather",
    """staging_id BIGINT NOT NULL, raw_json STRING NOT NULL, base_date DATE, base_time STRING,
       nx INT, ny INT, load_timestamp TIMESTAMP_NTZ, processed BOOLEAN""",
    key=("staging_id",),
)

SITES = TableSpec(
    "location_context",
    """entry_id BIGINT NOT NULL, admin_district_code STRING, city STRING, sub_address STRING,
       nx INT, ny INT""",
    key=("entry_id",),
)

HOLIDAYS = TableSpec(
    "holiday_dates",
    "holiday_date DATE NOT NULL, holiday_name STRING",
    key=("holiday_date",),
)

DIM_DATE = TableSpec(
    "dim_date",
    """date_id BIGINT NOT NULL, base_date DATE NOT NULL, year INT, month SMALLINT, day SMALLINT,
       day_of_week STRING, is_holiday STRING""",
    key=("date_id",),
)

DIM_TIME = TableSpec(
    "dim_time",
    "time_id BIGINT NOT NULL, base_time STRING NOT NULL, hour SMALLINT",
    key=("time_id",),
)

DIM_LOCATION = TableSpec(
    "dim_location",
    """location_id BIGINT NOT NULL, nx INT NOT NULL, ny INT NOT NULL,
       admin_district_code STRING, city STRING, sub_address STRING,
       effective_date DATE NOT NULL, expiration_date DATE, is_current BOOLEAN NOT NULL""",
    key=("location_id",),
)

DIM_CATEGORY = TableSpec(
    "dim_category",
    """category_id BIGINT NOT NULL, category_code STRING NOT NULL,
       category_description STRING, unit STRING,
       effective_date DATE NOT NULL, expiration_date DATE, is_current BOOLEAN NOT NULL""",
    key=("category_id",),
)

FACTS = TableSpec(
    "fact_weather_measurement",
    """date_id BIGINT NOT NULL, time_id BIGINT NOT NULL, location_id BIGINT NOT NULL,
       category_id BIGINT NOT NULL, measurement_value DECIMAL(10,2) NOT NULL""",
    key=("date_id", "time_id", "location_id", "category_id"),
    partition_by="date_id",
)

FEATURES = TableSpec(
    "feature_delays",
    """timestamp TIMESTAMP_NTZ NOT NULL, city STRING NOT NULL, day INT, hour INT,
       sin_hour DOUBLE, cos_hour DOUBLE, is_weekend INT, day_of_week_encoded SMALLINT,
       pty DOUBLE, reh DOUBLE, rn1 DOUBLE, t1h DOUBLE, wsd DOUBLE,
       pty_lag1 DOUBLE, pty_lag2 DOUBLE, delay_hours_lag1 DOUBLE, delay_hours_lag2 DOUBLE,
       delay_hours DOUBLE""",
    key=("timestamp", "city"),
    daily_by="timestamp",
)

SCORING_REQUESTS = TableSpec(
    "scoring_requests",
    """request_id BIGINT NOT NULL, received_at TIMESTAMP_NTZ, city STRING, content_type STRING,
       body STRING""",
    key=("request_id",),
)

TRACKING_LOG = TableSpec(
    "tracking_log",
    """event_id BIGINT NOT NULL, event_time TIMESTAMP_NTZ NOT NULL, city STRING NOT NULL,
       event_type STRING NOT NULL, run_id STRING,
       params STRUCT<n_estimators: INT, max_depth: INT, min_samples_split: INT,
                     min_samples_leaf: INT, random_state: INT, max_features: STRING>,
       data_timestamp_min TIMESTAMP_NTZ, data_timestamp_max TIMESTAMP_NTZ, rmse DOUBLE,
       artifact_uri STRING""",
    key=("event_id",),
)

# A row goes to the left child if its feature is at most the threshold. A leaf has no feature.
TREE_NODE = "feature: STRING, threshold: DOUBLE, left_child: INT, right_child: INT, value: DOUBLE"

SAVED_MODELS = TableSpec(
    "saved_models",
    f"""model_id BIGINT NOT NULL, artifact_uri STRING NOT NULL, model_type STRING,
        trees ARRAY<ARRAY<STRUCT<{TREE_NODE}>>>""",
    key=("model_id",),
)

STAR_TABLES = (FACTS, DIM_DATE, DIM_TIME, DIM_LOCATION, DIM_CATEGORY)
WAREHOUSE_TABLES = (STAGING, *STAR_TABLES, FEATURES)
