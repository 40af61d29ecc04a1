WITH unstamped AS (
    SELECT p.*, playlist_id, playlist_name FROM ${current_video_details} p JOIN ${recent_rows} USING (video_id)
),
candidates AS ${stamped_rows}
FROM ${newest_per_video}
