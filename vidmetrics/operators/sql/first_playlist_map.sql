SELECT channel_id, video_id,
       first(playlist_id ORDER BY playlist_position) AS playlist_id,
       first(playlist_name ORDER BY playlist_position) AS playlist_name,
       count(DISTINCT playlist_id) AS playlist_count
FROM ${playlist_memberships}
GROUP BY channel_id, video_id
