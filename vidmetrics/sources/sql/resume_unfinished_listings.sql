-- Both runs together fetch what one would if each request that failed in the first had lost its first five calls.
WITH first_run AS MATERIALIZED ${service_pages},
later_calls AS MATERIALIZED (
    SELECT calls.*
    FROM (SELECT DISTINCT * FROM service_calls) calls
    LEFT JOIN (FROM first_run WHERE state = 'failed') failed
           ON failed.endpoint = calls.endpoint AND failed.request_key = calls.request_key
          AND failed.token IS NOT DISTINCT FROM calls.page_token
    QUALIFY failed.state IS NULL
         OR row_number() OVER (PARTITION BY calls.endpoint, calls.request_key, page_token ORDER BY called_at, call_id) > 5
),
both_runs AS (WITH service_calls AS (FROM later_calls) FROM ${service_pages}),
firsts AS (
    SELECT endpoint, request_key, arg_max(state, page_no) AS first_state, sum(attempts)::BIGINT AS first_attempts,
           count(item_count) AS first_pages
    FROM first_run
    GROUP BY ALL
)
SELECT endpoint, request_key, first_state, coalesce(arg_max(state, page_no), 'failed') AS final_state, first_attempts,
       coalesce(sum(attempts) FILTER (page_no >= first_pages), 0)::BIGINT AS later_attempts, first_pages,
       count(item_count) - first_pages AS later_pages, coalesce(sum(item_count), 0)::BIGINT AS item_count
FROM firsts LEFT JOIN both_runs USING (endpoint, request_key)
GROUP BY endpoint, request_key, first_state, first_attempts, first_pages
