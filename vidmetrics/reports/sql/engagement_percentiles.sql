SELECT video_id, channel_id, (like_count + comment_count) / view_count AS engagement_rate,
       cume_dist() OVER (PARTITION BY channel_id ORDER BY engagement_rate) AS channel_percentile,
       cume_dist() OVER (ORDER BY engagement_rate) AS overall_percentile
FROM ${latest_video_performance}
WHERE view_count > 0
