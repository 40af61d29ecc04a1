WITH candidates AS (SELECT *, NULL::INT AS from_batch FROM video_snapshots UNION ALL FROM snapshot_stage)
SELECT * EXCLUDE (recency)
FROM ${valid_candidates}
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY recency, from_batch NULLS FIRST) = 1
