"""SQL definitions of the training set queries. Model training has no SQL equivalent."""

from raincheck.queries.inputs_sql import IS_COMPLETE, expand_template
from raincheck.weather import FEATURE_VALUE_COLUMNS, PREDICTORS

_SPLIT_CTES = f"""
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY city ORDER BY timestamp) AS row_no,
               count(*) OVER (PARTITION BY city) AS city_rows
        FROM feature_delays WHERE {IS_COMPLETE}
    ),
    parts AS (
        SELECT *, if(row_no > city_rows - (city_rows + 4) // 5, 'test', 'train') AS split
        FROM numbered
    )"""

SPLIT_ROWS = f"WITH {_SPLIT_CTES} SELECT * FROM parts"

TRAINING_MATRIX = f"""
    SELECT timestamp, city, [{expand_template("{0}::DOUBLE", PREDICTORS)}] AS features,
           ln(1 + delay_hours) AS delay_hours_log
    FROM feature_delays WHERE {IS_COMPLETE}"""

TIME_ORDERED_SPLIT = f"""
    WITH {_SPLIT_CTES}
    SELECT timestamp, city, row_no, city_rows, split,
           max(timestamp) FILTER (split = 'train') OVER (PARTITION BY city) AS train_until
    FROM parts"""

EXPORT_TRAINING_JSON = f"""
    WITH {_SPLIT_CTES}
    SELECT * EXCLUDE (delay_hours, row_no, city_rows, split),
           ln(1 + delay_hours) AS delay_hours_log, split
    FROM parts"""

BASELINE_RUN_SUMMARY = f"""
    WITH {_SPLIT_CTES}
    SELECT city, count(*) FILTER (split = 'train') AS train_rows,
           count(*) FILTER (split = 'test') AS test_rows,
           min(timestamp) FILTER (split = 'train') AS data_timestamp_min,
           max(timestamp) FILTER (split = 'train') AS data_timestamp_max,
           sqrt(avg(pow(delay_hours - delay_hours_lag1, 2)) FILTER (split = 'test'))
               AS persistence_rmse,
           sqrt(avg(pow(delay_hours - usual, 2)) FILTER (split = 'test')) AS mean_rmse
    FROM (SELECT *, avg(delay_hours) FILTER (split = 'train') OVER (PARTITION BY city) AS usual
          FROM parts)
    GROUP BY city"""

FEATURE_DRIFT = f"""
    WITH {_SPLIT_CTES},
    long AS (
        SELECT city, split, unnest({list(FEATURE_VALUE_COLUMNS)}) AS feature,
               unnest([{expand_template("{0}", FEATURE_VALUE_COLUMNS)}]) AS x
        FROM parts
    ),
    shares AS (
        SELECT city, feature,
               count(*) FILTER (split = 'train') OVER everything AS train_rows,
               count(*) FILTER (split = 'test') OVER everything AS test_rows,
               count(*) FILTER (split = 'train') OVER (everything ORDER BY x) AS train_below,
               count(*) FILTER (split = 'test') OVER (everything ORDER BY x) AS test_below
        FROM long WINDOW everything AS (PARTITION BY city, feature)
    )
    SELECT city, feature, train_rows, test_rows,
           max(abs(train_below * test_rows - test_below * train_rows)) / (train_rows * test_rows)
               AS distance
    FROM shares WHERE train_rows > 0 GROUP BY city, feature, train_rows, test_rows"""
