WITH candidates AS (
    FROM video_snapshots WHERE published_at >= (SELECT run_time - INTERVAL (28 * 24) HOUR FROM run)
)
FROM ${newest_per_video}
