"""SQL definitions of the staging queries."""

from raincheck.queries.inputs_sql import OBSERVATION_KEY, USABLE_CTES

STAGING_BACKLOG = """
    SELECT nx, ny, base_date,
           count(*) FILTER (NOT processed) AS pending, count(*) FILTER (processed) AS done,
           count(*) FILTER (processed IS NULL) AS unflagged,
           min(staging_id) FILTER (NOT processed) AS first_id,
           max(staging_id) FILTER (NOT processed) AS last_id,
           min(load_timestamp) FILTER (NOT processed) AS waiting_since
    FROM staging_weather GROUP BY nx, ny, base_date HAVING pending > 0"""

VALIDATE_STAGING_ROWS = f"""
    WITH {USABLE_CTES}
    SELECT staging_id, observed_at, category, measurement_value, verdict
    FROM checked WHERE NOT processed"""

MARK_STAGING_PROCESSED = """
    SELECT * REPLACE (if(changed, true, processed) AS processed)
    FROM (
        SELECT *, processed IS FALSE
                  AND coalesce(load_timestamp <= TIMESTAMP '2025-03-06 00:10:00', true) AS changed
        FROM staging_weather
    )"""

EXPORT_STAGING_TEXT = """
    SELECT staging_id, replace(raw_json, '''', '''''') AS escaped_json,
           strftime(base_date, '%Y-%m-%d') AS base_date, base_time, nx, ny,
           strftime(load_timestamp, '%Y-%m-%d %H:%M:%S') AS load_timestamp
    FROM staging_weather"""

CONFLICTING_REPLAYS = f"""
    WITH {USABLE_CTES},
    copies AS (
        SELECT *, lag(measurement_value) OVER (PARTITION BY {OBSERVATION_KEY} ORDER BY staging_id)
                  AS earlier
        FROM usable
    )
    SELECT {OBSERVATION_KEY}, count(*) AS copies, count(DISTINCT measurement_value) AS distinct_values,
           arg_min(measurement_value, staging_id) AS kept_value,
           arg_max(measurement_value, staging_id) AS newest_value,
           count(*) FILTER (measurement_value <> earlier) AS changes
    FROM copies GROUP BY {OBSERVATION_KEY} HAVING distinct_values > 1"""

LATE_ARRIVALS = f"""
    WITH {USABLE_CTES},
    firsts AS (
        SELECT *, load_timestamp + INTERVAL 9 HOUR AS arrival,
               date_diff('minute', observed_at, date_trunc('minute', arrival)) AS late
        FROM usable QUALIFY row_number() OVER (PARTITION BY {OBSERVATION_KEY} ORDER BY staging_id) = 1
    )
    SELECT nx, ny, count(*) AS observations,
           list(late ORDER BY late)[(count(*) + 1) // 2] AS median_minutes,
           list(late ORDER BY late)[(95 * count(*) + 99) // 100] AS p95_minutes,
           max(late) AS max_minutes,
           count(*) FILTER (observed_at < date_trunc('hour', arrival) - INTERVAL 2 HOUR)
               AS beyond_lookback
    FROM firsts WHERE arrival IS NOT NULL GROUP BY nx, ny"""

EXACT_DISTINCT_OBSERVATIONS = f"""
    WITH {USABLE_CTES}
    SELECT coalesce(base_date::TEXT, 'all') AS period, count(*) AS row_count,
           count(DISTINCT (nx, ny)) AS cells, count(DISTINCT ({OBSERVATION_KEY})) AS observations
    FROM usable GROUP BY ROLLUP (base_date)"""
