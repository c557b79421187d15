"""Reference SQL for the model registry queries."""

from raincheck.weather import PREDICTORS

_IS_READY = """event_type = 'run' AND run_id IS NOT NULL AND artifact_uri IS NOT NULL
            AND rmse <= 0.5"""

# A version is promoted by the first promotion request logged while it is the latest for its city.
REGISTRY_CTES = f"""
    events AS (
        SELECT *, (count(*) FILTER ({_IS_READY})
                   OVER (PARTITION BY city ORDER BY event_time, event_id))::INT AS version
        FROM tracking_log
    ),
    moves AS (
        SELECT city, version, event_id, event_time AS promoted_at,
               lag(version) OVER w AS archived_version, lead(event_time) OVER w AS archived_at,
               row_number() OVER (PARTITION BY city ORDER BY version DESC) AS recency
        FROM (FROM events WHERE event_type = 'promote' AND version > 0
              QUALIFY row_number() OVER (PARTITION BY city, version
                                         ORDER BY event_time, event_id) = 1)
        WINDOW w AS (PARTITION BY city ORDER BY version)
    ),
    versions AS (
        SELECT e.*, promoted_at, archived_at, recency,
               version = max(version) OVER (PARTITION BY city) AS is_newest,
               CASE WHEN recency = 1 THEN 'prod' WHEN recency = 2 THEN 'archived'
                    WHEN recency IS NULL AND is_newest THEN 'staging' END AS alias
        FROM (FROM events WHERE {_IS_READY}) e LEFT JOIN moves USING (city, version)
    )"""

VALIDATION_GATE = """
    SELECT event_id, city, run_id, if(isnan(l.rmse), NULL, l.rmse) AS rmse,
           CASE WHEN l.rmse IS NULL OR isnan(l.rmse) THEN 'no_metric'
                WHEN l.rmse > 0.5 THEN 'too_high' WHEN run_id IS NULL THEN 'no_run'
                WHEN artifact_uri IS NULL THEN 'no_artifact' ELSE 'ready' END AS verdict,
           (verdict IN ('no_artifact', 'ready'))::INT AS validation_passed
    FROM tracking_log l WHERE event_type = 'run'"""

VERIFY_SAVED_MODELS = f"""
    WITH newest AS (
        FROM saved_models QUALIFY model_id = max(model_id) OVER (PARTITION BY artifact_uri)
    ),
    trees AS (SELECT model_id, unnest(trees) AS tree FROM newest),
    nodes AS (
        SELECT model_id, len(tree) AS size, generate_subscripts(tree, 1) AS next, unnest(tree) AS n
        FROM trees
    ),
    corrupt AS (
        SELECT model_id FROM newest WHERE coalesce(len(trees), 0) = 0
        UNION SELECT model_id FROM trees WHERE coalesce(len(tree), 0) = 0
        UNION SELECT model_id FROM nodes
        WHERE if(n.feature IS NULL, isfinite(n.value),
                 n.feature IN {PREDICTORS} AND isfinite(n.threshold)
                 AND n.left_child BETWEEN next AND size - 1
                 AND n.right_child BETWEEN next AND size - 1) IS NOT TRUE
    )
    SELECT event_id, city, run_id,
           ((run_id IS NOT NULL AND rmse <= 0.5) IS TRUE)::INT AS validation_passed,
           CASE WHEN validation_passed = 0 THEN 'skipped' WHEN model_id IS NULL THEN 'missing'
                WHEN model_type IS DISTINCT FROM 'random_forest_regressor' THEN 'wrong_type'
                WHEN is_corrupt THEN 'corrupt' ELSE 'verified' END AS artifact_status,
           if(artifact_status = 'verified', len(m.trees), NULL)::INT AS tree_count,
           if(artifact_status = 'verified', len(flatten(m.trees)), NULL) AS node_count,
           if(artifact_status = 'verified', 'runs:/' || run_id || '/random_forest_model', NULL)
               AS model_uri
    FROM tracking_log LEFT JOIN newest m USING (artifact_uri)
    LEFT JOIN (SELECT model_id, true AS is_corrupt FROM corrupt) USING (model_id)
    WHERE event_type = 'run'"""

REGISTER_MODEL_VERSIONS = f"""
    WITH {REGISTRY_CTES}
    SELECT city, version, event_id, run_id, event_time AS registered_at,
           'runs:/' || run_id || '/random_forest_model' AS model_uri, rmse,
           params.n_estimators AS n_estimators, params.max_depth AS max_depth, is_newest
    FROM versions"""

PROMOTE_TO_PRODUCTION = f"""
    WITH {REGISTRY_CTES}
    SELECT p.event_id, p.city, p.event_time,
           if(m.version IS NULL, 'nothing_staged', 'promoted') AS outcome, m.version, v.run_id,
           v.artifact_uri || '/random_forest_model' AS model_uri, m.archived_version
    FROM tracking_log p LEFT JOIN moves m USING (event_id)
    LEFT JOIN versions v ON v.city = m.city AND v.version = m.version
    WHERE p.event_type = 'promote'"""

MODEL_STAGES = f"""
    WITH {REGISTRY_CTES}
    SELECT city, version, run_id,
           CASE WHEN recency = 1 THEN 'production' WHEN recency > 1 THEN 'archived'
                ELSE 'staging' END AS stage,
           alias, promoted_at, archived_at
    FROM versions"""

COMPARE_STAGING_TO_PROD = f"""
    WITH {REGISTRY_CTES},
    best AS (
        SELECT city, first(version ORDER BY rmse, version DESC) AS best_version
        FROM versions GROUP BY city
    )
    SELECT city, s.version AS staging_version, s.rmse AS staging_rmse,
           p.version AS prod_version, p.rmse AS prod_rmse, best_version,
           CASE WHEN p.version IS NULL THEN 'first' WHEN s.rmse < p.rmse THEN 'better'
                WHEN s.rmse = p.rmse THEN 'same' ELSE 'worse' END AS verdict
    FROM (FROM versions WHERE alias = 'staging') s JOIN best USING (city)
    LEFT JOIN (FROM versions WHERE alias = 'prod') p USING (city)"""

RETRAINING_DUE = f"""
    WITH {REGISTRY_CTES}
    SELECT city, version AS prod_version, data_timestamp_max AS trained_until,
           max(timestamp) AS newest_feature,
           count(*) FILTER ((timestamp > data_timestamp_max) IS NOT FALSE) AS new_rows,
           (data_timestamp_max < max(timestamp) - INTERVAL 168 HOUR) IS NOT FALSE AS due
    FROM feature_delays LEFT JOIN (FROM versions WHERE alias = 'prod') USING (city)
    GROUP BY city, version, data_timestamp_max"""

SERVING_VERSION_PER_REQUEST = f"""
    WITH {REGISTRY_CTES},
    served AS (
        FROM versions WHERE promoted_at IS NOT NULL
        QUALIFY version = max(version) OVER (PARTITION BY city, promoted_at)
    )
    SELECT request_id, r.city, received_at, version, run_id, artifact_uri, promoted_at
    FROM (SELECT DISTINCT request_id, city, received_at FROM scoring_requests) r
    ASOF LEFT JOIN served s ON s.city = r.city AND received_at >= promoted_at"""
