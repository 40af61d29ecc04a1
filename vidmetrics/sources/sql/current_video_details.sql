SELECT * EXCLUDE (request_key, fetched_at, page_no, item_position, item)
FROM ${payload_rows}
WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, request_key, page_no, item_position) = 1
