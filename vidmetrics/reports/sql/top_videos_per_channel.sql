SELECT channel_id, row_number() OVER (PARTITION BY channel_id ORDER BY view_count DESC, video_id)::INT AS view_rank,
       video_id, video_title, published_at, view_count, like_count, comment_count
FROM ${latest_video_performance}
QUALIFY view_rank <= 10
