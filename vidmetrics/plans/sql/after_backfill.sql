WITH batch AS ${backfilled_rows}
FROM batch
UNION ALL FROM ${daily_rows} WHERE EXISTS (FROM batch)
UNION ALL FROM video_snapshots WHERE NOT EXISTS (FROM batch)
