WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id, playlist_id) AS videos
    FROM (SELECT DISTINCT channel_id, playlist_id, playlist_position, video_id FROM ${playlist_memberships})
)
SELECT channel_id, a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, count(*) AS shared_videos,
       a.videos AS videos_a, b.videos AS videos_b, count(*) / (a.videos + b.videos - count(*)) AS jaccard
FROM held a JOIN held b USING (channel_id, video_id)
WHERE a.playlist_position < b.playlist_position
GROUP BY channel_id, a.playlist_id, b.playlist_id, a.videos, b.videos
