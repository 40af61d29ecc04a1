WITH ingested AS ${ingest_new_videos},
candidates AS (
    WITH video_snapshots AS (FROM ingested),
    run AS (SELECT run_time + INTERVAL 30 MINUTE AS run_time FROM ${default_run})
    FROM ${after_refresh}
)
FROM ${newest_per_video}
