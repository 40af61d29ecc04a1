-- Each call once, with its `body` if that is a complete JSON object, and its outcome.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(response_body) THEN response_body::JSON END AS document
    FROM (SELECT DISTINCT * FROM api_calls)
)
SELECT * EXCLUDE (response_body, document),
       CASE WHEN json_type(document) = 'OBJECT' THEN document END AS body,
       CASE WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL THEN 'damaged'
            ELSE 'ok' END AS outcome
FROM documents
