"""Reference SQL for the scoring queries that do not train a model."""

from raincheck.queries.inputs_sql import NUMBER_PATTERN, expand_template, strict_json
from raincheck.queries.lifecycle_sql import REGISTRY_CTES, VERIFY_SAVED_MODELS
from raincheck.weather import FEATURE_VALUE_COLUMNS, PREDICTORS

_COLUMN_APPEARS_ONCE = "len(list_filter(names, lambda name: name = '{0}')) = 1"
_RAW_VALUE = "sent[list_position(names, '{0}')]"
_NUMERIC_VALUE = f"if(regexp_full_match({_RAW_VALUE}, {NUMBER_PATTERN}), try_cast({_RAW_VALUE} AS DOUBLE), NULL) AS {{0}}"

_SCORABLE_CTES = f"""
    requests AS (
        SELECT *, {strict_json("body")} AS document,
               json_extract_string(document, '$.columns[*]') AS names,
               json_extract(document, '$.data[*]') AS lines
        FROM (SELECT *, count(*) AS captures FROM scoring_requests GROUP BY ALL)
    ),
    judged AS (
        SELECT *, CASE
            WHEN content_type IS DISTINCT FROM 'application/json' THEN 'content_type'
            WHEN json_type(document, '$.columns') IS DISTINCT FROM 'ARRAY'
              OR json_type(document, '$.data') IS DISTINCT FROM 'ARRAY'
              OR len(list_filter(lines, lambda line: json_type(line) <> 'ARRAY')) > 0
                THEN 'not_json'
            WHEN NOT ({expand_template(_COLUMN_APPEARS_ONCE, ("timestamp", "city", *FEATURE_VALUE_COLUMNS), " AND ")})
                THEN 'columns'
            WHEN len(list_filter(lines, lambda line: json_array_length(line) <> len(names))) > 0
                THEN 'ragged' END AS fault
        FROM requests
    ),
    listed AS (
        SELECT request_id, city, names, unnest(range(len(lines)))::INT AS row_pos,
               json_extract_string(unnest(lines), '$[*]') AS sent
        FROM judged WHERE fault IS NULL
    ),
    typed AS (
        SELECT request_id, row_pos,
               try_strptime({_RAW_VALUE.format("timestamp")}, '%Y-%m-%d %H:%M:%S') AS timestamp, city,
               {expand_template(_NUMERIC_VALUE, FEATURE_VALUE_COLUMNS)}
        FROM listed
        WHERE {_RAW_VALUE.format("city")} = city AND {_RAW_VALUE.format("timestamp")} = timestamp::TEXT
    ),
    scorable AS (FROM typed WHERE {expand_template("isfinite({0})", FEATURE_VALUE_COLUMNS, " AND ")})"""

PARSE_SCORING_REQUESTS = f"""
    WITH {_SCORABLE_CTES}
    SELECT *, CASE WHEN delay_hours > -1 THEN ln(1 + delay_hours) END AS delay_hours_log
    FROM scorable"""

SCORING_REQUEST_REJECTS = f"""
    WITH {_SCORABLE_CTES}
    SELECT request_id, city, coalesce(fault, 'no_rows') AS reason, captures
    FROM judged ANTI JOIN scorable USING (request_id)"""

RESPONSE_VALUES = f"""
    WITH {_SCORABLE_CTES}
    SELECT request_id, arg_min(timestamp, row_pos)::TEXT AS time,
           list(delay_hours_lag1 ORDER BY row_pos) AS y_pred,
           list(delay_hours ORDER BY row_pos) AS y_true
    FROM scorable GROUP BY request_id"""

PERSISTENCE_ERRORS = f"""
    WITH {_SCORABLE_CTES}
    SELECT city, timestamp::DATE AS base_date, count(*) AS row_count,
           sqrt(avg(pow(delay_hours_lag1 - delay_hours, 2))) AS persistence_rmse
    FROM scorable GROUP BY city, base_date"""

SCORE_SAVED_MODELS = f"""
    WITH RECURSIVE {REGISTRY_CTES},
    scored AS (
        SELECT timestamp, city, delay_hours, version, event_id, artifact_uri,
               [{", ".join(PREDICTORS)}]::DOUBLE[] AS x
        FROM feature_delays LEFT JOIN (FROM versions WHERE alias = 'prod') USING (city)
    ),
    forests AS (
        SELECT artifact_uri, unnest(trees) AS tree
        FROM (FROM saved_models QUALIFY model_id = max(model_id) OVER (PARTITION BY artifact_uri))
    ),
    walks AS (
        SELECT timestamp, city, x, tree, tree[1] AS n
        FROM scored JOIN forests USING (artifact_uri)
        WHERE len(list_filter(x, lambda v: isfinite(v))) = len(x) AND event_id IN (
            SELECT event_id FROM ({VERIFY_SAVED_MODELS}) WHERE artifact_status = 'verified')
        UNION ALL
        SELECT timestamp, city, x, tree,
               tree[1 + if(x[list_position({list(PREDICTORS)}, n.feature)] <= n.threshold,
                           n.left_child, n.right_child)]
        FROM walks WHERE n.feature IS NOT NULL
    ),
    leaves AS (
        SELECT timestamp, city, exp(avg(n.value)) - 1 AS y_pred
        FROM walks WHERE n.feature IS NULL GROUP BY ALL
    )
    SELECT timestamp, city, if(isfinite(delay_hours), delay_hours, NULL) AS y_true, y_pred, version
    FROM scored LEFT JOIN leaves USING (timestamp, city)"""
