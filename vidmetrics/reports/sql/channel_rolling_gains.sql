WITH days AS (
    SELECT channel_id, data_capture_date AS day, coalesce(sum(view_gain), 0)::BIGINT AS gain
    FROM ${daily_video_gains}
    GROUP BY ALL
)
SELECT channel_id, d.day AS data_capture_date, d.gain AS gain_1d,
       sum(e.gain) FILTER (d.day - e.day < 7)::BIGINT AS gain_7d, sum(e.gain)::BIGINT AS gain_28d,
       coalesce(sum(e.gain) FILTER (d.day - e.day BETWEEN 7 AND 13), 0)::BIGINT AS gain_previous_7d,
       CASE WHEN gain_previous_7d > 0 THEN gain_7d / gain_previous_7d END AS week_over_week
FROM days d JOIN days e USING (channel_id)
WHERE d.day - e.day BETWEEN 0 AND 27
GROUP BY channel_id, d.day, d.gain
