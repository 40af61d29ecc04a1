WITH run AS ${default_run},
first_entries AS (
    SELECT DISTINCT playlist_id, video_id
    FROM ${configured_channel_directory} JOIN ${playlist_entries} ON playlist_id = uploads_playlist_id
    WHERE tracked AND entry_position <= 5
),
unstamped AS (SELECT *, 'Uploads' AS playlist_name FROM first_entries JOIN ${current_video_details} USING (video_id)),
candidates AS ${stamped_rows}
SELECT video_id, video_title, channel_name, playlist_id, playlist_name, channel_id,
       published_at AS publish_datetime, video_duration_seconds AS video_duration,
       like_count, view_count, comment_count, data_capture_date, data_capture_timestamp_utc
FROM ${valid_candidates}
