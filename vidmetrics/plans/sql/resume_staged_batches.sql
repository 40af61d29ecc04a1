WITH candidates AS (FROM snapshot_stage),
batch AS (
    SELECT * EXCLUDE (batch_no, recency)
    FROM ${valid_candidates}
    QUALIFY row_number() OVER (PARTITION BY video_id, data_capture_date ORDER BY batch_no DESC, recency) = 1
)
FROM ${merged_batch}
