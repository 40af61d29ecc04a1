WITH unstamped AS (
    FROM ${tracked_uploads}
    JOIN (SELECT * EXCLUDE (channel_id, channel_name) FROM ${current_video_details}) USING (video_id)
    LEFT JOIN ${first_playlist_map} USING (channel_id, video_id)
    WHERE video_id NOT IN (SELECT video_id FROM video_snapshots)
),
candidates AS ${stamped_rows}
FROM ${newest_per_video}
