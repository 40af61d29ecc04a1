-- The valid snapshot rows of `candidates`. The newer a row, the smaller its `recency`.
SELECT *, dense_rank() OVER (
    ORDER BY data_capture_timestamp_utc DESC, view_count DESC, like_count DESC, comment_count DESC,
             video_id, video_title, channel_name, channel_id, playlist_id NULLS LAST, playlist_name NULLS LAST,
             published_at, video_duration_seconds, data_capture_date
) AS recency
FROM candidates
WHERE COLUMNS([
    'video_id', 'video_title', 'channel_name', 'channel_id', 'published_at', 'video_duration_seconds',
    'like_count', 'view_count', 'comment_count', 'data_capture_date', 'data_capture_timestamp_utc'
]) IS NOT NULL
