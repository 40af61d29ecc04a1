SELECT * EXCLUDE (recency)
FROM ${valid_candidates}
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY recency) = 1
