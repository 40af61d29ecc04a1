SELECT video_id, data_capture_date, channel_id, view_count,
       (data_capture_date - lag(data_capture_date) OVER by_day)::INT AS days_elapsed,
       view_count - lag(view_count) OVER by_day AS view_gain,
       like_count - lag(like_count) OVER by_day AS like_gain,
       comment_count - lag(comment_count) OVER by_day AS comment_gain
FROM ${daily_rows}
WINDOW by_day AS (PARTITION BY video_id ORDER BY data_capture_date)
