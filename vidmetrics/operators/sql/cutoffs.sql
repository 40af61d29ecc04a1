SELECT channel_id, max(published_at) AS high_water_mark, max(data_capture_timestamp_utc) AS last_captured_at,
       coalesce(max(published_at), (SELECT run_time - INTERVAL 24 HOUR FROM run)) AS cutoff
FROM ${configured_ids} LEFT JOIN video_snapshots USING (channel_id)
GROUP BY channel_id
