-- The snapshot table after `batch` was upserted into it.
FROM video_snapshots ANTI JOIN batch USING (video_id, data_capture_date)
UNION ALL BY NAME
SELECT batch.* FROM batch LEFT JOIN video_snapshots USING (video_id, data_capture_date)
