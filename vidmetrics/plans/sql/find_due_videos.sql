WITH run AS ${default_run},
merged AS ${upsert_staged_rows}
FROM (
    WITH candidates AS (FROM merged WHERE published_at >= (SELECT run_time - INTERVAL (28 * 24) HOUR FROM run))
    FROM ${newest_per_video}
)
