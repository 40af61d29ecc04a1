WITH days AS (
    SELECT unnest(generate_series(min(data_capture_date), max(data_capture_date), INTERVAL 1 DAY))::DATE
               AS data_capture_date
    FROM video_snapshots
),
versions AS (
    SELECT *, count(*) OVER (PARTITION BY video_id, data_capture_date) > 1 AS conflicting,
           data_capture_date = min(data_capture_date) OVER (PARTITION BY video_id) AS is_new
    FROM (SELECT *, count(*) AS copies FROM video_snapshots GROUP BY ALL)
)
SELECT data_capture_date, coalesce(sum(copies), 0)::BIGINT AS row_count,
       count(DISTINCT video_id) AS videos, count(DISTINCT channel_id) AS channels, row_count - videos AS surplus_rows,
       count(DISTINCT video_id) FILTER (conflicting) AS conflicting_videos,
       count(DISTINCT video_id) FILTER (is_new) AS new_videos,
       coalesce(sum(copies) FILTER (playlist_id IS NULL), 0)::BIGINT AS unattributed_rows
FROM days LEFT JOIN versions USING (data_capture_date)
GROUP BY data_capture_date
