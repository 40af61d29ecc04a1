WITH chart AS (
    SELECT data_capture_date,
           row_number() OVER (PARTITION BY data_capture_date ORDER BY view_gain DESC, video_id)::INT AS chart_rank,
           video_id, channel_id, video_title, view_gain
    FROM ${one_day_gains}
    WHERE view_gain > 0
    QUALIFY chart_rank <= 20
)
SELECT today.*, before.chart_rank AS previous_rank
FROM chart today
LEFT JOIN chart before ON before.video_id = today.video_id AND before.data_capture_date = today.data_capture_date - 1
