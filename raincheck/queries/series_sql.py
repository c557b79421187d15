"""SQL definitions of the time series queries."""

from raincheck.queries.inputs_sql import (
    DELAY_EXPR,
    KNOWN,
    READINGS_CTE,
    expand_template,
)
from raincheck.weather import KNOWN_CODES, MEASURE_COLUMNS

_PIVOT_VALUE = (
    "max(measurement_value::DOUBLE) FILTER (category_code = upper('{0}')) AS {0}"
)
_CODE_IF_MISSING = "if(bool_or(category_code = '{0}'), NULL, '{0}')"
_ATTRIBUTES = ("nx", "ny", "admin_district_code", "sub_address", "is_holiday")

MEASURE_VALUES = expand_template(_PIVOT_VALUE, MEASURE_COLUMNS)
HAS_NO_DUPLICATES = "count(*) = count(DISTINCT (observed_at, category_code))"
HAS_ALL_CODES = f"count(DISTINCT category_code) FILTER (category_code IN {KNOWN}) = 8"

_HOURLY_GRID = """unnest(generate_series(date_trunc('hour', min(observed_at)), max(observed_at),
                                   INTERVAL 1 HOUR))"""

_WIDE_CTES = f"""
    {READINGS_CTE},
    sound AS (SELECT city FROM readings GROUP BY city HAVING {HAS_NO_DUPLICATES}),
    wide AS (
        SELECT city, observed_at, {MEASURE_VALUES},
               {expand_template("arg_min({0}, category_code) AS {0}", _ATTRIBUTES)}
        FROM readings JOIN sound USING (city) GROUP BY city, observed_at
    )"""

RESAMPLED_CTES = f"""
    {_WIDE_CTES},
    resampled AS (
        SELECT g.city, timestamp, {expand_template("arg_min({0}, observed_at) AS {0}", MEASURE_COLUMNS)},
               count(observed_at)::INT AS times
        FROM (SELECT city, {_HOURLY_GRID} AS timestamp FROM wide GROUP BY city) g
        LEFT JOIN wide w ON w.city = g.city AND date_trunc('hour', observed_at) = timestamp
        GROUP BY g.city, timestamp
    )"""

REJECTED_CITIES = f"""
    WITH {READINGS_CTE},
    cities AS (
        SELECT city, count(DISTINCT (observed_at, category_code)) FILTER (copies > 1)
                   AS repeated_pairs,
               concat_ws(',', {expand_template(_CODE_IF_MISSING, KNOWN_CODES)})
                   AS missing_codes,
               count(*) AS readings, count(DISTINCT (nx, ny)) AS cells
        FROM (SELECT *, count(*) OVER (PARTITION BY city, observed_at, category_code) AS copies
              FROM readings)
        WHERE city IS NOT NULL GROUP BY city
    )
    SELECT city, CASE WHEN missing_codes = '' THEN 'repeated'
                      WHEN repeated_pairs = 0 THEN 'missing' ELSE 'both' END AS reason,
           repeated_pairs, missing_codes, readings, cells
    FROM cities WHERE repeated_pairs > 0 OR missing_codes <> ''"""

_CELL_HOURS_CTES = f"""
    {READINGS_CTE},
    hours AS (
        SELECT nx, ny, category_code, date_trunc('hour', observed_at) AS timestamp,
               first(measurement_value ORDER BY observed_at, measurement_value) AS hour_value
        FROM readings GROUP BY ALL
    )"""

SERIES_GAPS = f"""
    WITH {_CELL_HOURS_CTES}
    SELECT nx, ny, category_code, earlier + INTERVAL 1 HOUR AS gap_start,
           timestamp - INTERVAL 1 HOUR AS gap_end,
           date_diff('hour', earlier, timestamp) - 1 AS missing_hours,
           earlier::DATE <> timestamp::DATE AS crosses_midnight
    FROM (SELECT *, lag(timestamp) OVER (PARTITION BY nx, ny, category_code ORDER BY timestamp)
                    AS earlier
          FROM hours)
    WHERE missing_hours > 0"""

LAG_MEASURES = f"""
    WITH {_CELL_HOURS_CTES}
    SELECT *,
        max(hour_value) OVER (s RANGE BETWEEN INTERVAL 1 HOUR PRECEDING
                                          AND INTERVAL 1 HOUR PRECEDING) AS lag1,
        max(hour_value) OVER (s RANGE BETWEEN INTERVAL 2 HOUR PRECEDING
                                          AND INTERVAL 2 HOUR PRECEDING) AS lag2
    FROM hours WINDOW s AS (PARTITION BY nx, ny, category_code ORDER BY timestamp)"""

PIVOT_MEASURES = f"WITH {_WIDE_CTES} SELECT * FROM wide"

RESAMPLE_HOURLY = f"WITH {RESAMPLED_CTES} SELECT * FROM resampled"

INTERPOLATE_MEASURES = f"""
    WITH {RESAMPLED_CTES},
    long AS (
        SELECT city, timestamp, upper(code) AS category_code, v
        FROM resampled UNPIVOT INCLUDE NULLS (v FOR code IN (reh, rn1, t1h, uuu, vec, vvv, wsd))
    ),
    known AS (FROM long WHERE v IS NOT NULL)
    SELECT city, long.timestamp, category_code,
           coalesce(long.v, a.v + (b.v - a.v) * date_diff('hour', a.timestamp, long.timestamp)
                                / date_diff('hour', a.timestamp, b.timestamp), a.v, b.v)
               AS linear_value,
           CASE WHEN long.v IS NOT NULL THEN 'observed' WHEN a.v IS NULL THEN 'backfilled'
                WHEN b.v IS NULL THEN 'carried' ELSE 'interpolated' END AS fill,
           b.v AS next_value
    FROM long
    ASOF LEFT JOIN known a USING (city, category_code, timestamp)
    ASOF LEFT JOIN (SELECT city AS place, category_code AS code, timestamp, v FROM known) b
        ON place = city AND code = category_code AND long.timestamp <= b.timestamp
    WHERE linear_value IS NOT NULL"""

IMPUTE_RAIN_TYPE = f"""
    WITH {RESAMPLED_CTES},
    modes AS (
        SELECT city, pty AS city_mode FROM resampled WHERE pty IS NOT NULL GROUP BY city, pty
        QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, pty) = 1
    )
    SELECT city, timestamp, coalesce(r.pty, city_mode) AS pty, r.pty IS NULL AS imputed, city_mode
    FROM resampled r JOIN modes USING (city)"""

DELAY_LABELS = f"""
    WITH {_WIDE_CTES}
    SELECT city, observed_at, (pty >= 1) IS TRUE AS wet, (rn1 >= 1) IS TRUE AS heavy_rain,
           (wsd >= 7) IS TRUE AS windy, (t1h < 0 OR t1h > 30) IS TRUE AS extreme_temperature,
           {DELAY_EXPR} AS delay_hours
    FROM wide"""

CALENDAR_FEATURES = f"""
    WITH {READINGS_CTE}
    SELECT city, timestamp, day(timestamp)::INT AS day, hour(timestamp)::INT AS hour,
           sin(2 * pi() * hour(timestamp) / 24) AS sin_hour,
           cos(2 * pi() * hour(timestamp) / 24) AS cos_hour,
           (isodow(timestamp) >= 6)::INT AS is_weekend,
           (timestamp::DATE IN (SELECT holiday_date FROM holiday_dates))::INT AS is_holiday,
           (list_position(
               ['Friday', 'Monday', 'Saturday', 'Sunday', 'Thursday', 'Tuesday', 'Wednesday'],
               dayname(timestamp)) - 1)::SMALLINT AS day_of_week_encoded
    FROM (SELECT city, {_HOURLY_GRID} AS timestamp FROM readings WHERE city IS NOT NULL GROUP BY city)"""
