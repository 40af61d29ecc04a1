WITH readings AS (
    FROM ${daily_rows} UNPIVOT (metric_value FOR metric IN (view_count, like_count, comment_count))
)
SELECT video_id, r.data_capture_date, metric, r.channel_id, r.metric_value, e.metric_value AS earlier_peak,
       e.data_capture_date AS peak_date, e.metric_value - r.metric_value AS shortfall
FROM readings r JOIN readings e USING (video_id, metric)
WHERE e.data_capture_date < r.data_capture_date AND e.metric_value > r.metric_value
QUALIFY row_number() OVER (
    PARTITION BY video_id, metric, r.data_capture_date ORDER BY e.metric_value DESC, e.data_capture_date
) = 1
