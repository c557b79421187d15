"""Reference SQL for the ingestion queries."""

from raincheck.queries.inputs_sql import strict_json

ITEMS_CTES = f"""
    parsed AS (
        SELECT *, coalesce(json_array_length(document, '$.response.body.items.item'), 0)::INT AS n
        FROM (SELECT *, {strict_json("body")} AS document FROM api_responses)
    ),
    good AS (FROM parsed WHERE http_status = 200 AND n > 0),
    listed AS (
        SELECT response_id, requested_at, nx, ny, unnest(range(n))::INT AS item_pos,
               unnest(json_extract(document, '$.response.body.items.item[*]')) AS item
        FROM good
    ),
    items AS (
        SELECT *, item ->> '$.baseDate' AS date_text, item ->> '$.baseTime' AS base_time,
               CASE WHEN regexp_full_match(date_text, '[0-9]{{8}}') AND date_text >= '0001'
                    THEN try_strptime(date_text, '%Y%m%d')::DATE END AS base_date
        FROM listed
    )"""


def build_staged_items_sql(id_offset: str) -> str:
    """Build SQL for staged items, giving each response an equal-size ID block above `id_offset`."""
    return f"""
        SELECT response_id, item_pos,
               {id_offset} + before * (SELECT max(n) FROM good) + item_pos + 1 AS staging_id,
               item::TEXT AS raw_json, base_date, base_time, nx, ny,
               item ->> '$.category' AS category, item ->> '$.obsrValue' AS obsr_value
        FROM items
        JOIN (SELECT response_id, row_number() OVER (ORDER BY response_id) - 1 AS before
              FROM api_responses) USING (response_id)
        WHERE base_date IS NOT NULL"""


NEW_ITEMS = build_staged_items_sql(
    "(SELECT coalesce(max(staging_id), 0) FROM staging_weather)"
)

INGEST_RESPONSES = f"WITH {ITEMS_CTES} SELECT *, false AS processed FROM ({NEW_ITEMS})"

_LOCAL_HOUR = "date_trunc('hour', requested_at + INTERVAL 9 HOUR)"

REQUESTED_HOURS = f"""
    SELECT unnest(generate_series(min({_LOCAL_HOUR}), max({_LOCAL_HOUR}), INTERVAL 1 HOUR))
           AS local_hour
    FROM api_responses"""

_PLANNED_CTE = f"""
    planned AS (
        FROM (SELECT DISTINCT nx, ny FROM location_context WHERE nx IS NOT NULL AND ny IS NOT NULL),
             ({REQUESTED_HOURS})
    )"""

REQUEST_GRID = f"""
    WITH {_PLANNED_CTE}
    SELECT nx, ny, strftime(local_hour, '%Y%m%d') AS base_date,
           strftime(local_hour, '%H%M') AS base_time,
           local_hour - INTERVAL 9 HOUR + INTERVAL 10 MINUTE AS due_at
    FROM planned"""

MISSED_REQUESTS = f"""
    WITH {ITEMS_CTES}, {_PLANNED_CTE}
    SELECT nx, ny, local_hour, count(response_id) AS attempts,
           CASE WHEN count(response_id) = 0 THEN 'never_asked'
                WHEN bool_or(http_status = 200) THEN 'bad_body' ELSE 'no_answer' END AS reason
    FROM planned
    LEFT JOIN (SELECT *, {_LOCAL_HOUR} AS local_hour FROM parsed) USING (nx, ny, local_hour)
    GROUP BY nx, ny, local_hour
    HAVING count(*) FILTER (http_status = 200 AND n > 0) = 0"""

FETCH_OUTCOMES = """
    WITH fetches AS (
        SELECT fetch_id, count(*) AS recorded,
               first(r ORDER BY attempt, response_id) AS opening,
               last(r ORDER BY attempt, response_id) AS closing
        FROM api_responses r GROUP BY fetch_id
    )
    SELECT fetch_id, opening.nx AS nx, opening.ny AS ny, opening.requested_at AS started_at,
           recorded, closing.attempt AS last_attempt, closing.http_status AS last_status,
           closing.response_id AS response_id,
           CASE WHEN last_status = 200 THEN 'ok' WHEN last_status IS NULL THEN 'timeout'
                WHEN last_status NOT IN (500, 502, 503, 504) THEN 'failed'
                WHEN last_attempt >= 4 THEN 'exhausted' ELSE 'retry_due' END AS outcome
    FROM fetches"""

RESPONSE_QUARANTINE = f"""
    WITH {ITEMS_CTES},
    bad AS (SELECT response_id, count(*) AS undated FROM items WHERE base_date IS NULL GROUP BY 1)
    SELECT response_id, nx, ny, requested_at,
           CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN 'http_error'
                WHEN document IS NULL THEN 'not_json' WHEN n = 0 THEN 'no_items'
                WHEN undated > 0 THEN 'bad_item' END AS reason,
           coalesce(undated, 0)::INT AS bad_items, body
    FROM parsed LEFT JOIN bad USING (response_id)
    WHERE reason IS NOT NULL"""

RESPONSE_CONSISTENCY = f"""
    WITH {ITEMS_CTES},
    strays AS (
        SELECT response_id,
               count(*) FILTER (try_cast(item ->> '$.nx' AS DOUBLE) IS DISTINCT FROM nx
                             OR try_cast(item ->> '$.ny' AS DOUBLE) IS DISTINCT FROM ny) AS cells,
               count(*) FILTER (
                   date_text IS DISTINCT FROM strftime({_LOCAL_HOUR}, '%Y%m%d')
                   OR if(length(base_time) BETWEEN 1 AND 3, lpad(base_time, 4, '0'), base_time)
                      IS DISTINCT FROM strftime({_LOCAL_HOUR}, '%H%M')) AS hours
        FROM items GROUP BY response_id
    )
    SELECT response_id, document ->> '$.response.header.resultCode' AS result_code,
           try_cast(document ->> '$.response.body.totalCount' AS INT) AS total_count,
           n AS item_count, coalesce(total_count > n, false) AS cut_off,
           cells::INT AS other_cell, hours::INT AS other_hour
    FROM good JOIN strays USING (response_id)"""
