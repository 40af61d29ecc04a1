WITH run AS ${default_run},
video_snapshots AS (FROM main.video_snapshots WHERE false)
FROM ${backfilled_rows}
