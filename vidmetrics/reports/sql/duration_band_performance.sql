SELECT channel_id,
       CASE WHEN video_duration_seconds <= 0 THEN 'unknown'
            WHEN video_duration_seconds <= 60 THEN 'short'
            WHEN video_duration_seconds <= 1200 THEN 'medium'
            ELSE 'long' END AS band,
       count(*) AS videos, sum(view_count)::BIGINT AS views, views / videos AS mean_views,
       sum(like_count + comment_count) / nullif(views, 0) AS engagement_rate
FROM ${latest_video_performance}
GROUP BY channel_id, band
