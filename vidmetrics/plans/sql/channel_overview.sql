SELECT channel_id, history_rows, capture_dates, count(video_id) AS videos, coalesce(sum(view_count), 0)::BIGINT AS views,
       coalesce(sum(like_count), 0)::BIGINT AS likes, coalesce(sum(comment_count), 0)::BIGINT AS comments
FROM (
    SELECT channel_id, count(*) AS history_rows, count(DISTINCT data_capture_date) AS capture_dates
    FROM video_snapshots
    GROUP BY ALL
)
LEFT JOIN ${latest_video_performance} USING (channel_id)
GROUP BY ALL
