-- Each request with the attempts that a client with five tries makes, and its answer if it gets one.
WITH tried AS (
    SELECT *, row_number() OVER (PARTITION BY endpoint, request_key, page_token ORDER BY called_at, call_id) AS attempt
    FROM ${distinct_calls}
    QUALIFY attempt <= 5
)
SELECT endpoint, request_key, page_token,
       coalesce(min(attempt) FILTER (outcome = 'ok'), count(*))::INT AS attempts,
       arg_min(call_id, attempt) FILTER (outcome = 'ok') AS answer_call_id,
       (arg_min(body, attempt) FILTER (outcome = 'ok'))::JSON AS answer
FROM tried
GROUP BY ALL
