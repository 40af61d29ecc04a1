WITH days AS (
    SELECT video_id, data_capture_date AS day, video_title, view_count,
           lag(data_capture_date) OVER (PARTITION BY video_id ORDER BY data_capture_date) AS previous_day
    FROM ${daily_rows}
)
SELECT n.video_id, n.day AS changed_on, o.video_title AS old_title, n.video_title AS new_title,
       o.view_count - earlier.view_count AS gain_before, later.view_count - n.view_count AS gain_after
FROM days n
JOIN days o ON o.video_id = n.video_id AND o.day = n.previous_day
LEFT JOIN days earlier ON earlier.video_id = n.video_id AND earlier.day = o.day - 3
LEFT JOIN days later ON later.video_id = n.video_id AND later.day = n.day + 3
WHERE o.video_title <> n.video_title
