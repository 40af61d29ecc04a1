WITH compared AS (
    SELECT n.video_id, n.data_capture_date,
           (SELECT count(*) FROM video_snapshots s
            WHERE s.video_id = n.video_id AND s.data_capture_date = n.data_capture_date) AS stored_rows,
           to_json(n) AS staged, to_json(o) AS held,
           n.data_capture_timestamp_utc < o.data_capture_timestamp_utc AS older,
           n.view_count - o.view_count AS view_change
    FROM ${combined_stage} n
    LEFT JOIN ${daily_rows} o ON o.video_id = n.video_id AND o.data_capture_date = n.data_capture_date
),
differences AS (
    SELECT *, list_filter(json_keys(staged), lambda name: (staged ->> name) IS DISTINCT FROM (held ->> name)) AS changed
    FROM compared
)
SELECT video_id, data_capture_date, stored_rows,
       CASE WHEN stored_rows = 0 THEN 'insert'
            WHEN len(changed) = 0 THEN 'unchanged'
            WHEN older THEN 'stale'
            ELSE 'update' END AS action,
       CASE WHEN action IN ('stale', 'update') THEN array_to_string(changed, ',') ELSE '' END AS changed_columns,
       view_change
FROM differences
