"""SQL definitions of the streaming outputs after all available data has been processed."""

from raincheck.queries.features_sql import REPLAY_HOURLY_FEATURES
from raincheck.queries.ingestion_sql import ITEMS_CTES, build_staged_items_sql
from raincheck.queries.inputs_sql import OBSERVATION_KEY, SITE_CTE, USABLE_CTES
from raincheck.queries.lifecycle_sql import REGISTRY_CTES
from raincheck.queries.warehouse_sql import IS_HOLIDAY

_FIRST_COPY = f"QUALIFY row_number() OVER (PARTITION BY {OBSERVATION_KEY} ORDER BY staging_id) = 1"

STREAM_INGEST = f"WITH {ITEMS_CTES} {build_staged_items_sql('0')}"

STREAM_STAR_LOAD = f"""
    WITH {USABLE_CTES}, {SITE_CTE}
    SELECT {OBSERVATION_KEY}, measurement_value, if(entry_id IS NULL, 'UNKNOWN', city) AS city,
           {IS_HOLIDAY} AS is_holiday
    FROM usable LEFT JOIN site USING (nx, ny) {_FIRST_COPY}"""

STREAM_HOURLY_FEATURES = REPLAY_HOURLY_FEATURES

STREAM_DEDUP_OBSERVATIONS = f"""
    WITH {USABLE_CTES}
    SELECT {OBSERVATION_KEY}, staging_id, measurement_value FROM usable
    WHERE observed_at >= date_trunc('hour', load_timestamp + INTERVAL 9 HOUR) - INTERVAL 2 HOUR
    {_FIRST_COPY}"""

STREAM_HOUR_COMPLETENESS = f"""
    WITH {USABLE_CTES}
    SELECT nx, ny, date_trunc('hour', observed_at) AS hour_start, count(*) AS row_count,
           count(DISTINCT category)::INT AS codes, codes = 8 AS complete
    FROM usable GROUP BY nx, ny, hour_start"""

STREAM_LATEST_CONDITIONS = f"""
    WITH {USABLE_CTES}
    SELECT nx, ny, category_code, observed_at, staging_id, measurement_value FROM usable
    QUALIFY row_number() OVER (PARTITION BY nx, ny, category_code
                               ORDER BY observed_at DESC, staging_id) = 1"""

STREAM_MODEL_ALIASES = f"""
    WITH {REGISTRY_CTES}
    SELECT city, count(*)::INT AS versions, count(promoted_at)::INT AS promotions,
           max(version) FILTER (alias = 'staging') AS staging_version,
           max(version) FILTER (alias = 'prod') AS prod_version,
           max(version) FILTER (alias = 'archived') AS archived_version
    FROM versions GROUP BY city"""
