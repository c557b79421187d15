"""Reference SQL for the feature queries."""

from raincheck.queries.ingestion_sql import ITEMS_CTES, NEW_ITEMS, REQUESTED_HOURS
from raincheck.queries.inputs_sql import (
    VALIDATION_CTES,
    DELAY_EXPR,
    IS_COMPLETE,
    READINGS_CTE,
    STORED_READINGS,
    expand_template,
)
from raincheck.queries.series_sql import (
    HAS_ALL_CODES,
    MEASURE_VALUES,
    RESAMPLED_CTES,
    HAS_NO_DUPLICATES,
)
from raincheck.queries.warehouse_sql import INSERTED_CTES
from raincheck.weather import FEATURE_VALUE_COLUMNS, LAG_FEATURES, MODEL_MEASURES

_LINEAR_FILL = """coalesce({0},
    lag({0} IGNORE NULLS) OVER s + (lead({0} IGNORE NULLS) OVER s - lag({0} IGNORE NULLS) OVER s)
        * (n - lag(if({0} IS NULL, NULL, n) IGNORE NULLS) OVER s)
        / (lead(if({0} IS NULL, NULL, n) IGNORE NULLS) OVER s
           - lag(if({0} IS NULL, NULL, n) IGNORE NULLS) OVER s),
    lag({0} IGNORE NULLS) OVER s) AS {0}"""
_BACKWARD_FILL = "coalesce({0}, lead({0} IGNORE NULLS) OVER s) AS {0}"
_TWO_LAGS = "lag({0}, 1) OVER s AS {0}_lag1, lag({0}, 2) OVER s AS {0}_lag2"
_LAGS = expand_template(_TWO_LAGS, ("pty", "delay_hours"))
_SERIES_WINDOW = "WINDOW s AS (PARTITION BY city, run_hour ORDER BY timestamp)"

# Build the full feature grid for each series. Requires a `seen` CTE of readings with `run_hour`.
_FEATURE_CTES = f"""
    sound AS (
        SELECT city, run_hour FROM seen GROUP BY ALL HAVING {HAS_NO_DUPLICATES} AND {HAS_ALL_CODES}
    ),
    wide AS (
        SELECT *, {DELAY_EXPR} AS delay_hours, date_trunc('hour', observed_at) AS timestamp
        FROM (SELECT city, run_hour, observed_at, {MEASURE_VALUES}
              FROM seen JOIN sound USING (city, run_hour) GROUP BY city, run_hour, observed_at)
    ),
    slots AS (
        SELECT city, run_hour, timestamp, epoch(timestamp) / 3600 AS n,
               {expand_template("arg_min({0}, observed_at) AS {0}", (*MODEL_MEASURES, "delay_hours"))},
               hour(min(observed_at))::DOUBLE AS clock, min(observed_at) AS seen_at
        FROM (SELECT city, run_hour,
                     unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 1 HOUR))
                     AS timestamp
              FROM wide GROUP BY city, run_hour)
        LEFT JOIN wide USING (city, run_hour, timestamp)
        GROUP BY city, run_hour, timestamp
    ),
    modes AS (
        SELECT city, run_hour, pty AS usual FROM slots WHERE pty IS NOT NULL
        GROUP BY city, run_hour, pty
        QUALIFY row_number() OVER (PARTITION BY city, run_hour ORDER BY count(*) DESC, pty) = 1
    ),
    interpolated AS (
        SELECT city, run_hour, timestamp, seen_at, coalesce(pty, usual) AS pty,
               {expand_template(_LINEAR_FILL, ("reh", "rn1", "t1h", "wsd", "delay_hours", "clock"))}
        FROM slots JOIN modes USING (city, run_hour) {_SERIES_WINDOW}
    ),
    lagged AS (SELECT *, {_LAGS} FROM interpolated {_SERIES_WINDOW}),
    filled AS (
        SELECT * REPLACE ({expand_template(_BACKWARD_FILL, ("seen_at", *MODEL_MEASURES, *LAG_FEATURES))})
        FROM lagged {_SERIES_WINDOW}
    ),
    built AS (
        SELECT timestamp, city, day(seen_at)::INT AS day, floor(clock + 0.5)::INT AS hour,
               sin(2 * pi() * clock / 24) AS sin_hour, cos(2 * pi() * clock / 24) AS cos_hour,
               (dayname(seen_at) IN ('Saturday', 'Sunday'))::INT AS is_weekend,
               (dense_rank() OVER (PARTITION BY city, run_hour ORDER BY dayname(seen_at))
                - 1)::SMALLINT AS day_of_week_encoded,
               {expand_template("{0}", (*MODEL_MEASURES, *LAG_FEATURES))}, delay_hours, run_hour
        FROM filled
    )"""


def _build_hourly_runs_sql(run_hour_filter: str) -> str:
    """Build SQL for each city's latest row per run over `readings` matching `run_hour_filter`.

    Rows are deduplicated on city and timestamp, keeping the earliest run.
    """
    return f"""
        seen AS (
            FROM (SELECT *, date_trunc('hour', observed_at) + to_hours(unnest([0, 1, 2]))
                            AS run_hour
                  FROM readings)
            WHERE observed_at BETWEEN run_hour - INTERVAL 2 HOUR AND run_hour AND {run_hour_filter}
        ),
        {_FEATURE_CTES},
        newest AS (
            FROM built
            QUALIFY row_number() OVER (PARTITION BY city, run_hour ORDER BY timestamp DESC) = 1
        )
        SELECT * FROM newest
        QUALIFY row_number() OVER (PARTITION BY city, timestamp ORDER BY run_hour) = 1"""


BACKFILL_FEATURES = f"""
    WITH {READINGS_CTE}, seen AS (SELECT *, 0 AS run_hour FROM readings), {_FEATURE_CTES}
    SELECT * EXCLUDE (run_hour) FROM built"""

HOURLY_FEATURES = f"""
    SELECT * EXCLUDE (run_hour)
    FROM (WITH {READINGS_CTE}, {_build_hourly_runs_sql("run_hour = TIMESTAMP '2025-03-04 01:00:00'")})"""

REPLAY_HOURLY_FEATURES = f"WITH {READINGS_CTE}, {_build_hourly_runs_sql('true')}"

RESPONSES_TO_FEATURES = f"""
    WITH {ITEMS_CTES},
    staged AS (
        FROM staging_weather UNION ALL BY NAME
        SELECT staging_id, raw_json, base_date, base_time, nx, ny, false AS processed
        FROM ({NEW_ITEMS})
    ),
    {VALIDATION_CTES}, {INSERTED_CTES},
    readings AS ({STORED_READINGS} UNION ALL BY NAME FROM inserted),
    {_build_hourly_runs_sql(f"run_hour IN ({REQUESTED_HOURS})")}"""

PAST_ONLY_FEATURES = f"""
    WITH {RESAMPLED_CTES},
    carried AS (
        SELECT city, timestamp, times > 0 AS observed,
               {expand_template("last_value({0} IGNORE NULLS) OVER s AS {0}", MODEL_MEASURES)}
        FROM resampled WINDOW s AS (PARTITION BY city ORDER BY timestamp)
    )
    SELECT * EXCLUDE (delay_hours), {_LAGS}, delay_hours
    FROM (SELECT *, {DELAY_EXPR} AS delay_hours FROM carried)
    WINDOW s AS (PARTITION BY city ORDER BY timestamp)"""

HOURLY_BACKFILL_SKEW = f"""
    SELECT city, feature, count(*) AS pairs,
           count(*) FILTER ((x IS NULL) <> (y IS NULL)) AS one_null,
           count(*) FILTER (abs(x - y) > 1e-6) AS differing,
           coalesce(max(abs(x - y)) FILTER (abs(x - y) > 1e-6), 0) AS max_difference
    FROM (
        SELECT city, unnest({list(FEATURE_VALUE_COLUMNS)}) AS feature,
               unnest([{expand_template("b.{0}", FEATURE_VALUE_COLUMNS)}]) AS x,
               unnest([{expand_template("h.{0}", FEATURE_VALUE_COLUMNS)}]) AS y
        FROM ({BACKFILL_FEATURES}) b JOIN ({REPLAY_HOURLY_FEATURES}) h USING (timestamp, city)
    )
    GROUP BY city, feature"""

_STORED_CTE = f"""
    stored AS (
        SELECT timestamp, city, {expand_template("if(isnan({0}::DOUBLE), NULL, {0}) AS {0}", FEATURE_VALUE_COLUMNS)}
        FROM feature_delays
    )"""

MERGE_FEATURE_TABLE = f"""
    WITH {_STORED_CTE}, offered AS ({BACKFILL_FEATURES})
    SELECT stored.*, if(offered.city IS NULL, 'stored', 'kept') AS origin
    FROM stored LEFT JOIN offered USING (timestamp, city)
    UNION ALL
    SELECT *, 'inserted' FROM offered ANTI JOIN stored USING (timestamp, city)"""

LATEST_FEATURES = f"""
    WITH {_STORED_CTE}
    SELECT *, (epoch_us(max(timestamp) OVER ()) - epoch_us(timestamp)) // 3600000000 AS hours_behind
    FROM stored QUALIFY timestamp = max(timestamp) OVER (PARTITION BY city)"""

FEATURE_PREVIEW = f"""
    WITH {_STORED_CTE}
    SELECT *, (row_number() OVER (PARTITION BY city ORDER BY timestamp))::INT AS row_no
    FROM stored QUALIFY row_no <= 5"""

FILL_STORED_FEATURES = f"""
    WITH {_STORED_CTE},
    repaired AS (
        SELECT timestamp, city, {expand_template(_BACKWARD_FILL, FEATURE_VALUE_COLUMNS)}
        FROM stored WINDOW s AS (PARTITION BY city ORDER BY timestamp)
    )
    SELECT r.*, {expand_template("(r.{0} IS DISTINCT FROM stored.{0})::INT", FEATURE_VALUE_COLUMNS, " + ")} AS filled
    FROM repaired r JOIN stored USING (timestamp, city)"""

DATABASE_ROUND_TRIP = f"""
    SELECT timestamp, city, {expand_template("if(isfinite({0}::DOUBLE), {0}, NULL) AS {0}", FEATURE_VALUE_COLUMNS)}
    FROM feature_delays"""

_LAG_MISMATCH_COUNT = """count(*) FILTER (
    isfinite(f.delay_hours_lag{0}) AND isfinite(p{0}.delay_hours)
    AND abs(f.delay_hours_lag{0} - p{0}.delay_hours) > 1e-6) AS lag{0}_mismatches"""
_LAG_JOIN = """LEFT JOIN feature_delays p{0}
    ON p{0}.city = f.city AND p{0}.timestamp = f.timestamp - INTERVAL {0} HOUR"""

FEATURE_TABLE_AUDIT = f"""
    SELECT f.city, count(*) AS row_count, min(f.timestamp) AS first_timestamp,
           max(f.timestamp) AS last_timestamp,
           date_diff('hour', date_trunc('hour', first_timestamp),
                     date_trunc('hour', last_timestamp))
               + 1 - count(DISTINCT date_trunc('hour', f.timestamp)) AS skipped_hours,
           count(*) FILTER (NOT complete) AS incomplete_rows, {expand_template(_LAG_MISMATCH_COUNT, (1, 2))}
    FROM (SELECT *, {IS_COMPLETE} AS complete FROM feature_delays) f {expand_template(_LAG_JOIN, (1, 2), " ")}
    GROUP BY f.city"""

APPLY_PER_CITY = """
    SELECT city, timestamp, delay_hours,
           list_reduce(list(delay_hours) OVER (PARTITION BY city ORDER BY timestamp),
                       lambda smooth, delay: (smooth + delay) / 2) AS smoothed
    FROM feature_delays
    WHERE city IN (
        SELECT city FROM feature_delays GROUP BY city
        HAVING count(*) >= 3 AND count(*) = count(*) FILTER (isfinite(delay_hours))
    )"""
