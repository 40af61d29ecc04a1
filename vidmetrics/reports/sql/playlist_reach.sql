SELECT p.channel_id, p.playlist_id, p.playlist_name, count(e.video_id) AS videos, count(l.video_id) AS stored_videos,
       count(*) FILTER (l.channel_id <> p.channel_id) AS foreign_videos, coalesce(sum(view_count), 0)::BIGINT AS views,
       coalesce(sum(video_duration_seconds), 0)::BIGINT AS duration_seconds
FROM ${channel_playlists} p
LEFT JOIN (SELECT DISTINCT playlist_id, video_id FROM ${playlist_entries}) e ON e.playlist_id = p.playlist_id
LEFT JOIN ${latest_video_performance} l ON l.video_id = e.video_id
GROUP BY p.channel_id, p.playlist_id, p.playlist_name
