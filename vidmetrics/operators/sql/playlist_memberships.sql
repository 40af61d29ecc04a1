SELECT channel_id, playlist_id, entry_position, playlist_name, playlist_position, video_id, video_published_at
FROM ${channel_playlists} JOIN ${playlist_entries} USING (playlist_id)
