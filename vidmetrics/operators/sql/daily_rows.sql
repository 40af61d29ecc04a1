WITH candidates AS (FROM video_snapshots)
FROM ${newest_per_day}
