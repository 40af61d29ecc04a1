-- Daily rows with their gain, and the publish time, channel and age that the video's latest row gives.
SELECT d.* EXCLUDE (published_at), l.published_at, l.channel_id AS latest_channel_id,
       timezone('UTC', l.published_at)::DATE AS publish_date,
       (d.data_capture_date - publish_date)::INT AS age_days,
       d.view_count - lag(d.view_count) OVER (PARTITION BY video_id ORDER BY d.data_capture_date) AS view_gain
FROM ${daily_rows} d JOIN ${latest_video_performance} l USING (video_id)
