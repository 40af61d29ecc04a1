SELECT channel_id, channel_name, video_id, min(entry_position) AS entry_position
FROM ${configured_channel_directory} JOIN ${playlist_entries} ON playlist_id = uploads_playlist_id
WHERE tracked
GROUP BY ALL
