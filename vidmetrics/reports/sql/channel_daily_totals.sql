WITH daily AS (
    SELECT *, max(data_capture_date) OVER () AS last_day,
           lead(data_capture_date) OVER (PARTITION BY video_id ORDER BY data_capture_date) AS replaced_on
    FROM ${daily_rows}
),
channel_days AS (
    SELECT channel_id,
           unnest(generate_series(min(data_capture_date), max(last_day), INTERVAL 1 DAY))::DATE AS as_of_date
    FROM daily
    GROUP BY channel_id
)
SELECT c.channel_id, as_of_date, count(video_id) AS videos,
       count(*) FILTER (data_capture_date = as_of_date) AS captured_videos,
       coalesce(sum(view_count), 0)::BIGINT AS views, coalesce(sum(like_count), 0)::BIGINT AS likes,
       coalesce(sum(comment_count), 0)::BIGINT AS comments
FROM channel_days c
LEFT JOIN daily d ON d.channel_id = c.channel_id
                 AND as_of_date BETWEEN data_capture_date AND coalesce(replaced_on - 1, last_day)
GROUP BY c.channel_id, as_of_date
