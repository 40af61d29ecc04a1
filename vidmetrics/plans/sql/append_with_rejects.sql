WITH candidates AS (FROM snapshot_stage),
counted AS (
    SELECT data_capture_date, 'stored' AS kind FROM video_snapshots
    UNION ALL SELECT data_capture_date, 'staged' FROM snapshot_stage
    UNION ALL SELECT data_capture_date, 'valid' FROM ${valid_candidates}
)
SELECT data_capture_date,
       count(*) FILTER (kind = 'stored') AS rows_before,
       count(*) FILTER (kind = 'valid') AS appended_rows,
       count(*) FILTER (kind = 'staged') - appended_rows AS rejected_rows,
       rows_before + appended_rows AS rows_after
FROM counted
GROUP BY data_capture_date
