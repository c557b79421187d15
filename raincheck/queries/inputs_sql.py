"""Shared CTEs and expressions for the reference SQL."""

from raincheck.weather import FEATURE_VALUE_COLUMNS

KNOWN = "('PTY', 'REH', 'RN1', 'T1H', 'UUU', 'VEC', 'VVV', 'WSD')"
NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
OBSERVATION_KEY = "observed_at, nx, ny, category_code"


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for `{0}` in the template and join the results with `separator`."""
    return separator.join(template.format(name) for name in names)


def padded_time(time_expr: str) -> str:
    """Build SQL that zero-pads a time of day to HHMM, or returns null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({time_expr}, '[0-9]{{1,4}}')
                     AND try_cast({time_expr} AS INT) < 2400 AND try_cast({time_expr} AS INT) % 100 < 60
                THEN lpad({time_expr}, 4, '0') END"""


def strict_json(json_expr: str) -> str:
    """Build SQL that returns the input if it is strictly valid JSON, or null otherwise.

    DuckDB's `json_valid` alone would accept trailing commas, NaN and Inf.
    """
    outside_strings = rf"""regexp_replace({json_expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({json_expr})
                     AND NOT regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf')
                THEN {json_expr} END"""


OBSERVED_AT = f"try_strptime(base_date::TEXT || ' ' || {padded_time('base_time')}, '%Y-%m-%d %H%M')"

VALIDATION_CTES = f"""
    fields AS (
        SELECT *, document ->> '$.category' AS category, document ->> '$.obsrValue' AS number
        FROM (SELECT *, {strict_json("raw_json")} AS document FROM staged)
    ),
    typed AS (
        SELECT *, {OBSERVED_AT} AS observed_at,
               CASE WHEN regexp_full_match(number, {NUMBER_PATTERN})
                    THEN try_cast(trim(number) AS DECIMAL(10, 2)) END AS measurement_value
        FROM fields
    ),
    checked AS (
        SELECT *, CASE WHEN nx IS NULL OR ny IS NULL THEN 'no_cell'
                       WHEN observed_at IS NULL THEN 'bad_time'
                       WHEN category IS NULL OR category NOT IN {KNOWN} THEN 'unknown_category'
                       WHEN measurement_value IS NULL THEN 'bad_value'
                       ELSE 'usable' END AS verdict
        FROM typed
    ),
    usable AS (SELECT *, category AS category_code FROM checked WHERE verdict = 'usable')"""

USABLE_CTES = f"staged AS (FROM staging_weather), {VALIDATION_CTES}"

SITE_CTE = """
    site AS (
        SELECT * FROM location_context WHERE nx IS NOT NULL AND ny IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY nx, ny ORDER BY entry_id) = 1
    )"""

STORED_READINGS = f"""
    SELECT {OBSERVED_AT} AS observed_at, nx, ny, category_code, measurement_value, city,
           is_holiday, admin_district_code, sub_address, base_date
    FROM fact_weather_measurement
    JOIN dim_date USING (date_id) JOIN dim_time USING (time_id)
    JOIN dim_location USING (location_id) JOIN dim_category USING (category_id)
    WHERE observed_at IS NOT NULL"""

READINGS_CTE = f"readings AS ({STORED_READINGS})"

DELAY_EXPR = """(CASE WHEN pty >= 1 THEN 0.5 ELSE 0 END + CASE WHEN rn1 >= 1 THEN 0.25 ELSE 0 END
            + CASE WHEN wsd >= 7 THEN 0.25 ELSE 0 END
            + CASE WHEN t1h < 0 OR t1h > 30 THEN 0.5 ELSE 0 END)::DOUBLE"""

IS_COMPLETE = f"""coalesce({expand_template("isfinite({0}::DOUBLE)", FEATURE_VALUE_COLUMNS, " AND ")}
                           AND delay_hours >= 0, false)"""
