SELECT channel_id, max(published_at) AS high_water_mark, max(data_capture_timestamp_utc) AS last_captured_at,
       count(*) AS rows_seen
FROM video_snapshots
GROUP BY channel_id
