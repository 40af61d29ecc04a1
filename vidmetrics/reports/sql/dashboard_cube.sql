WITH latest AS (
    SELECT *, channel_id AS channel, strftime(timezone('UTC', published_at), '%Y-%m') AS month
    FROM ${latest_video_performance}
)
SELECT ['channel_month', 'channel', 'month', 'total'][grouping(channel, month) + 1] AS level,
       coalesce(channel, 'ALL') AS channel_id, coalesce(month, 'ALL') AS publish_month,
       count(*) AS videos, count(DISTINCT latest.channel_id) AS channels,
       sum(view_count)::BIGINT AS views, sum(like_count)::BIGINT AS likes, sum(comment_count)::BIGINT AS comments,
       sum(video_duration_seconds)::BIGINT AS duration_seconds
FROM latest
GROUP BY CUBE (channel, month)
HAVING count(*) > 0
