SELECT d.*, d.view_count - before.view_count AS view_gain
FROM ${daily_rows} d
JOIN ${daily_rows} before ON before.video_id = d.video_id AND before.data_capture_date = d.data_capture_date - 1
