-- The rows of `unstamped` as snapshots captured at the run time.
SELECT video_id, video_title, channel_name, channel_id, playlist_id, playlist_name,
       published_at, video_duration_seconds, like_count, view_count, comment_count,
       (SELECT timezone('UTC', run_time)::DATE FROM run) AS data_capture_date,
       (SELECT run_time FROM run) AS data_capture_timestamp_utc
FROM unstamped
