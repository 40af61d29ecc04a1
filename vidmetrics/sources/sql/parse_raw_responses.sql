SELECT call_id, endpoint, outcome,
       CASE WHEN outcome = 'ok' THEN coalesce(json_array_length(body, '$.items'), 0)::INT END AS item_count,
       CASE WHEN outcome = 'ok' THEN coalesce(array_to_string(
           CASE endpoint WHEN 'playlistItems' THEN json_extract_string(body, '$.items[*].contentDetails.videoId')
                         WHEN 'search' THEN json_extract_string(body, '$.items[*].id.videoId')
                         ELSE json_extract_string(body, '$.items[*].id') END, ','), '') END AS item_ids,
       CASE WHEN outcome = 'ok' THEN nullif(body ->> 'nextPageToken', '') END AS next_page_token,
       CASE WHEN outcome = 'http_error' THEN body ->> '$.error.message' END AS error_message
FROM ${distinct_calls}
