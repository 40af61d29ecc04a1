WITH days AS (
    SELECT *, lag(data_capture_date) OVER (PARTITION BY video_id ORDER BY data_capture_date) AS last_below_on
    FROM ${aged_rows}
)
SELECT video_id, milestone, channel_id, data_capture_date AS reached_on, age_days, last_below_on
FROM (SELECT *, unnest([1000, 10000, 100000, 1000000])::BIGINT AS milestone FROM days)
WHERE view_count >= milestone
QUALIFY row_number() OVER (PARTITION BY video_id, milestone ORDER BY data_capture_date) = 1
