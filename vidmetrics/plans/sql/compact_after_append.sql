WITH candidates AS (FROM video_snapshots UNION ALL SELECT * EXCLUDE (batch_no) FROM snapshot_stage)
FROM ${newest_per_day}
