SELECT video_id, channel_id, s.playlist_id AS stored_playlist_id, s.playlist_name AS stored_playlist_name,
       c.playlist_id AS current_playlist_id, c.playlist_name AS current_playlist_name,
       CASE WHEN s.playlist_id IS NULL THEN 'added'
            WHEN c.playlist_id IS NULL THEN 'removed'
            WHEN s.playlist_id <> c.playlist_id THEN 'moved'
            ELSE 'renamed' END AS drift
FROM ${latest_video_performance} s LEFT JOIN ${first_playlist_map} c USING (video_id, channel_id)
WHERE channel_id IN (SELECT request_key FROM playlist_pages)
  AND (s.playlist_id IS DISTINCT FROM c.playlist_id
       OR s.playlist_id = c.playlist_id AND s.playlist_name IS DISTINCT FROM c.playlist_name)
