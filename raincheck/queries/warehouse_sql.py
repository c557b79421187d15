"""SQL definitions of the warehouse queries."""

from raincheck.queries.inputs_sql import (
    OBSERVATION_KEY,
    READINGS_CTE,
    SITE_CTE,
    STORED_READINGS,
    USABLE_CTES,
    expand_template,
    padded_time,
)
from raincheck.schemas import WAREHOUSE_TABLES
from raincheck.weather import MEASURES, PLACE_ATTRIBUTES

_PROFILE_TEMPLATE = """
    SELECT '{0}' AS table_name, column_name,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
           row_count, row_count - filled AS null_count
    FROM (DESCRIBE {0})
    JOIN (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {0})
          ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled)
    USING (column_name)"""

CREATE_WAREHOUSE_TABLES = expand_template(
    _PROFILE_TEMPLATE, (spec.name for spec in WAREHOUSE_TABLES), " UNION ALL "
)

IS_HOLIDAY = (
    "if(base_date IN (SELECT holiday_date FROM holiday_dates), 'TRUE', 'FALSE')"
)

INSERTED_CTES = f"""
    {SITE_CTE},
    firsts AS (
        FROM usable WHERE NOT processed
        QUALIFY row_number() OVER (PARTITION BY {OBSERVATION_KEY} ORDER BY staging_id) = 1
    ),
    place AS (
        FROM dim_location WHERE is_current
        QUALIFY row_number() OVER (PARTITION BY nx, ny ORDER BY location_id DESC) = 1
    ),
    calendar AS (
        FROM dim_date QUALIFY row_number() OVER (PARTITION BY base_date ORDER BY date_id DESC) = 1
    ),
    inserted AS (
        SELECT {OBSERVATION_KEY}, measurement_value,
               CASE WHEN location_id IS NOT NULL THEN place.city
                    WHEN entry_id IS NOT NULL THEN site.city ELSE 'UNKNOWN' END AS city,
               if(date_id IS NULL, {IS_HOLIDAY}, calendar.is_holiday) AS is_holiday
        FROM (FROM firsts ANTI JOIN ({STORED_READINGS}) USING ({OBSERVATION_KEY}))
        LEFT JOIN place USING (nx, ny) LEFT JOIN site USING (nx, ny)
        LEFT JOIN calendar USING (base_date)
    )"""

LOAD_STAR_SCHEMA = f"WITH {USABLE_CTES}, {INSERTED_CTES} SELECT * FROM inserted"


def _build_extend_dimension_sql(table: str, id_column: str, order_by: str) -> str:
    """Build SQL to union `table` with `added`, assigning the next IDs in `order_by` order."""
    return f"""
        SELECT {id_column}, {id_column} AS stored_id, * EXCLUDE ({id_column}) FROM {table}
        UNION ALL BY NAME
        SELECT (SELECT coalesce(max({id_column}), 0) FROM {table})
               + row_number() OVER (ORDER BY {order_by}) AS {id_column}, *
        FROM added"""


LOAD_DIM_DATE = f"""
    WITH added AS (
        SELECT DISTINCT base_date, year(base_date)::INT AS year,
               month(base_date)::SMALLINT AS month, day(base_date)::SMALLINT AS day,
               dayname(base_date) AS day_of_week, {IS_HOLIDAY} AS is_holiday
        FROM staging_weather ANTI JOIN dim_date USING (base_date)
        WHERE NOT processed AND base_date IS NOT NULL
    ) {_build_extend_dimension_sql("dim_date", "date_id", "base_date")}"""

LOAD_DIM_TIME = f"""
    WITH added AS (
        SELECT hhmm AS base_time, hhmm[:2]::SMALLINT AS hour
        FROM (SELECT {padded_time("base_time")} AS hhmm FROM staging_weather WHERE NOT processed
              EXCEPT SELECT {padded_time("base_time")} FROM dim_time)
        WHERE hhmm IS NOT NULL
    ) {_build_extend_dimension_sql("dim_time", "time_id", "base_time")}"""

LOAD_DIM_LOCATION = f"""
    WITH {SITE_CTE},
    cells AS (
        SELECT nx, ny, min(base_date) AS effective_date
        FROM staging_weather ANTI JOIN (FROM dim_location WHERE is_current) USING (nx, ny)
        WHERE NOT processed AND nx IS NOT NULL AND ny IS NOT NULL AND base_date IS NOT NULL
        GROUP BY nx, ny
    ),
    added AS (
        SELECT nx, ny, {expand_template("if(entry_id IS NULL, 'UNKNOWN', {0}) AS {0}", PLACE_ATTRIBUTES)},
               effective_date, true AS is_current
        FROM cells LEFT JOIN site USING (nx, ny)
    ) {_build_extend_dimension_sql("dim_location", "location_id", "nx, ny")}"""

LOAD_DIM_CATEGORY = f"""
    WITH {USABLE_CTES},
    legend (category_code, category_description, unit) AS (
        VALUES {expand_template("{0}", ((code, *metadata) for code, metadata in MEASURES.items()))}
    ),
    added AS (
        SELECT legend.*, min(base_date) AS effective_date, true AS is_current
        FROM checked JOIN legend ON category = category_code
        WHERE NOT processed AND base_date IS NOT NULL
          AND category NOT IN (SELECT category_code FROM dim_category WHERE is_current)
        GROUP BY ALL
    ) {_build_extend_dimension_sql("dim_category", "category_id", "category_code")}"""

RESOLVE_FACT_KEYS = f"""
    WITH {USABLE_CTES}
    SELECT *, (date_id + time_id + location_id + category_id) IS NOT NULL AS resolved
    FROM (
        SELECT staging_id,
               (SELECT max(date_id) FROM dim_date d WHERE d.base_date = u.base_date) AS date_id,
               (SELECT max(time_id) FROM dim_time t
                WHERE {padded_time("t.base_time")} = lpad(u.base_time, 4, '0')) AS time_id,
               (SELECT max(location_id) FROM dim_location l
                WHERE is_current AND l.nx = u.nx AND l.ny = u.ny) AS location_id,
               (SELECT max(category_id) FROM dim_category c
                WHERE is_current AND c.category_code = u.category_code) AS category_id,
               measurement_value
        FROM usable u
    )"""

MERGE_LOCATION_VERSIONS = f"""
    WITH {SITE_CTE},
    judged AS (
        SELECT l.*, is_current AND entry_id IS NOT NULL
               AND ({expand_template("l.{0} IS DISTINCT FROM site.{0}", PLACE_ATTRIBUTES, " OR ")}) AS closes
        FROM dim_location l LEFT JOIN site USING (nx, ny)
    ),
    revised AS (
        SELECT * EXCLUDE (closes)
                 REPLACE (if(closes, DATE '2025-03-10', expiration_date) AS expiration_date,
                          is_current AND NOT closes AS is_current),
               if(closes, 'closed', 'kept') AS change
        FROM judged
    ),
    added AS (
        SELECT * EXCLUDE (entry_id), DATE '2025-03-10' AS effective_date, true AS is_current,
               'added' AS change
        FROM site ANTI JOIN (FROM revised WHERE is_current) USING (nx, ny)
    ) {_build_extend_dimension_sql("revised", "location_id", "nx, ny")}"""

COMPACT_STAR_SCHEMA = """
    WITH d AS (SELECT date_id, min(date_id) OVER (PARTITION BY base_date) AS kept FROM dim_date),
    t AS (
        SELECT time_id, min(time_id) OVER (PARTITION BY
            if(regexp_full_match(base_time, '[0-9]{1,3}'), lpad(base_time, 4, '0'), base_time)
        ) AS kept FROM dim_time
    ),
    l AS (
        SELECT location_id, min(location_id) OVER (PARTITION BY
            nx, ny, admin_district_code, city, sub_address, expiration_date, is_current
        ) AS kept FROM dim_location
    ),
    c AS (
        SELECT category_id, min(category_id) OVER (PARTITION BY
            category_code, category_description, unit, expiration_date, is_current
        ) AS kept FROM dim_category
    )
    SELECT coalesce(d.kept, f.date_id) AS date_id, coalesce(t.kept, f.time_id) AS time_id,
           coalesce(l.kept, f.location_id) AS location_id,
           coalesce(c.kept, f.category_id) AS category_id,
           first(measurement_value ORDER BY f.date_id, f.time_id, f.location_id, f.category_id)
               AS measurement_value,
           count(*) AS merged
    FROM fact_weather_measurement f
    LEFT JOIN d USING (date_id) LEFT JOIN t USING (time_id)
    LEFT JOIN l USING (location_id) LEFT JOIN c USING (category_id)
    GROUP BY 1, 2, 3, 4"""

STAR_JOIN_MEASUREMENTS = """
    SELECT measurement_value, base_date, year, month, day, day_of_week, is_holiday, base_time, hour,
           category_code, category_description, unit, nx, ny, admin_district_code, city, sub_address
    FROM fact_weather_measurement
    LEFT JOIN dim_date USING (date_id) LEFT JOIN dim_time USING (time_id)
    LEFT JOIN dim_location USING (location_id) LEFT JOIN dim_category USING (category_id)"""

WEATHER_ROLLUP = f"""
    WITH {READINGS_CTE}
    SELECT CASE grouping(city, base_date) WHEN 0 THEN 'city_day' WHEN 1 THEN 'city' ELSE 'all' END
               AS grain,
           category_code, city, base_date, count(*) AS readings, count(DISTINCT (nx, ny)) AS cells,
           min(measurement_value) AS min_value, max(measurement_value) AS max_value,
           sum(measurement_value)::DOUBLE / count(*) AS mean_value
    FROM readings GROUP BY category_code, ROLLUP (city, base_date)"""

SORTED_DAILY_VALUES = f"""
    WITH {READINGS_CTE}
    SELECT category_code, base_date, list(measurement_value ORDER BY measurement_value) AS sorted
    FROM readings GROUP BY category_code, base_date"""

_FACT_KEY = "date_id, time_id, location_id, category_id"
_KEYS_AND_REQUIRED = {
    "staging_weather": ("staging_id", "raw_json"),
    "fact_weather_measurement": (_FACT_KEY, "measurement_value"),
    "dim_date": ("date_id", "base_date"),
    "dim_time": ("time_id", "base_time"),
    "dim_location": ("location_id", "nx, ny, effective_date, is_current"),
    "dim_category": ("category_id", "category_code, effective_date, is_current"),
    "feature_delays": ("timestamp, city", "city"),
}
_JOINED_FACTS = """fact_weather_measurement JOIN dim_date USING (date_id)
    JOIN dim_time USING (time_id) JOIN dim_location USING (location_id)
    JOIN dim_category USING (category_id)"""


def _build_duplicate_count_sql(key: str, source: str) -> str:
    return f"SELECT count(*) - count(DISTINCT row({key})) FROM {source}"


def _generate_constraint_rules():
    for table, (key, required_columns) in _KEYS_AND_REQUIRED.items():
        null_condition = expand_template(
            "{0} IS NULL", f"{key}, {required_columns}".split(", "), " OR "
        )
        yield table, "null_required", f"SELECT count(*) FROM {table} WHERE {null_condition}"
        yield table, "repeated_key", _build_duplicate_count_sql(key, table)
    for table, key in (("dim_date", "base_date"), ("dim_time", "base_time")):
        yield table, "repeated_natural_key", _build_duplicate_count_sql(key, table)
    for table, key in (("dim_location", "nx, ny"), ("dim_category", "category_code")):
        yield table, "repeated_natural_key", _build_duplicate_count_sql(
            key, f"{table} WHERE is_current"
        )
        no_current_row_sql = (
            f"SELECT 1 FROM {table} GROUP BY {key} HAVING NOT bool_or(is_current)"
        )
        yield table, "no_current_row", f"SELECT count(*) FROM ({no_current_row_sql})"
    fact_table = "fact_weather_measurement"
    yield fact_table, "orphan", f"SELECT count(*) - (SELECT count(*) FROM {_JOINED_FACTS}) FROM {fact_table}"
    observation_key = "base_date, base_time, nx, ny, category_code"
    yield fact_table, "repeated_observation", _build_duplicate_count_sql(
        observation_key, _JOINED_FACTS
    )


CONSTRAINT_AUDIT = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, ({count_sql}) AS violations"
    for table, rule, count_sql in _generate_constraint_rules()
)

STAGING_FACT_RECONCILIATION = f"""
    WITH {USABLE_CTES}, {READINGS_CTE},
    acknowledged AS (
        SELECT {OBSERVATION_KEY}, arg_min(measurement_value, staging_id) AS staged_value
        FROM usable WHERE processed GROUP BY {OBSERVATION_KEY}
    )
    SELECT {OBSERVATION_KEY}, staged_value, count(measurement_value) AS facts,
           min(measurement_value) AS fact_value,
           CASE WHEN facts = 0 THEN 'missing' WHEN facts > 1 THEN 'repeated'
                WHEN fact_value = staged_value THEN 'equal' ELSE 'differs' END AS status
    FROM acknowledged LEFT JOIN readings USING ({OBSERVATION_KEY})
    GROUP BY {OBSERVATION_KEY}, staged_value"""
