WITH candidates AS (SELECT * EXCLUDE (batch_no) FROM snapshot_stage)
FROM ${newest_per_day}
