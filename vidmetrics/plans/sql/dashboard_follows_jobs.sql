WITH ingested AS MATERIALIZED (
    WITH run AS (SELECT run_time + INTERVAL 13 HOUR AS run_time FROM ${default_run})
    FROM ${after_ingest}
),
refreshed AS MATERIALIZED (
    WITH video_snapshots AS (FROM ingested),
    run AS (SELECT run_time + INTERVAL '13 hours 30 minutes' AS run_time FROM ${default_run})
    FROM ${after_refresh}
),
backfilled AS MATERIALIZED (
    WITH video_snapshots AS (FROM refreshed),
    run AS (SELECT run_time + INTERVAL 48 HOUR AS run_time FROM ${default_run})
    FROM ${after_backfill}
)
SELECT 'published' AS phase, * FROM ${video_overview}
UNION ALL SELECT 'ingest', * FROM (WITH video_snapshots AS (FROM ingested) FROM ${video_overview})
UNION ALL SELECT 'refresh', * FROM (WITH video_snapshots AS (FROM refreshed) FROM ${video_overview})
UNION ALL SELECT 'backfill', * FROM (WITH video_snapshots AS (FROM backfilled) FROM ${video_overview})
