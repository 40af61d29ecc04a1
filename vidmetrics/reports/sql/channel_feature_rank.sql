WITH RECURSIVE
channels AS (
    SELECT request_key AS channel_id FROM playlist_pages UNION SELECT channel_id FROM ${latest_video_performance}
),
links AS (
    SELECT m.channel_id AS source, l.channel_id AS target,
           count(DISTINCT video_id) / sum(count(DISTINCT video_id)) OVER (PARTITION BY m.channel_id) AS share
    FROM ${playlist_memberships} m JOIN ${latest_video_performance} l USING (video_id)
    WHERE m.channel_id <> l.channel_id
    GROUP BY m.channel_id, l.channel_id
),
scores(iteration, channel_id, score) AS (
    SELECT 0, channel_id, 1 / count(*) OVER () FROM channels
    UNION ALL
    SELECT iteration + 1, channel_id,
           (0.15 + 0.85 * sum(CASE WHEN source IS NULL THEN score ELSE 0 END) OVER ()) / count(*) OVER ()
               + 0.85 * coalesce(received, 0)
    FROM scores
    LEFT JOIN (SELECT DISTINCT source FROM links) ON source = channel_id
    LEFT JOIN (SELECT target, sum(s.score * share) AS received FROM scores s JOIN links l ON l.source = s.channel_id
               GROUP BY target) ON target = channel_id
    WHERE iteration < 20
)
SELECT channel_id, (SELECT count(*) FROM links WHERE target = channel_id) AS featured_by, score
FROM scores
WHERE iteration = 20
