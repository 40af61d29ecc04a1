WITH merged AS MATERIALIZED ${upsert_staged_rows}
SELECT 'before' AS phase, * FROM ${channel_overview}
UNION ALL
SELECT 'after', * FROM (WITH video_snapshots AS (FROM merged) FROM ${channel_overview})
