WITH candidates AS ${latest_video_performance}
SELECT channel_id, first(channel_name ORDER BY recency) AS channel_name, count(*) AS videos,
       sum(view_count)::BIGINT AS views, sum(like_count)::BIGINT AS likes, sum(comment_count)::BIGINT AS comments,
       median(view_count)::DOUBLE AS median_views, (likes + comments) / nullif(views, 0) AS engagement_rate,
       max(published_at) AS last_published_at
FROM ${valid_candidates}
GROUP BY channel_id
