SELECT * EXCLUDE (recency)
FROM ${valid_candidates}
QUALIFY row_number() OVER (PARTITION BY video_id, data_capture_date ORDER BY recency) = 1
