WITH RECURSIVE
requests AS (SELECT *, nullif(answer ->> 'nextPageToken', '') AS next_token FROM ${answered_requests}),
reached(endpoint, request_key, page_no, token, asked) AS (
    SELECT DISTINCT endpoint, request_key, 0, NULL::VARCHAR, []::VARCHAR[]
    FROM api_calls
    WHERE endpoint IN ('playlists', 'playlistItems', 'search')
    UNION ALL
    SELECT endpoint, request_key, page_no + 1, next_token, list_append(asked, next_token)
    FROM reached JOIN requests USING (endpoint, request_key)
    WHERE token IS NOT DISTINCT FROM page_token AND next_token IS NOT NULL AND NOT list_contains(asked, next_token)
)
SELECT p.endpoint, p.request_key, page_no, coalesce(attempts, 0) AS attempts, answer_call_id,
       CASE WHEN answer IS NOT NULL THEN coalesce(json_array_length(answer, '$.items'), 0)::INT END AS item_count,
       CASE WHEN answer IS NULL THEN 'failed'
            WHEN next_token IS NULL THEN 'end'
            WHEN list_contains(asked, next_token) THEN 'loop'
            ELSE 'more' END AS state
FROM reached p
LEFT JOIN requests r
       ON p.endpoint = r.endpoint AND p.request_key = r.request_key AND p.token IS NOT DISTINCT FROM r.page_token
