WITH captures AS (
    SELECT video_id, latest_channel_id AS channel_id, view_count, epoch_us(published_at) AS published,
           epoch_us(data_capture_timestamp_utc) AS captured, unnest([1, 7, 14, 21]) AS age_days
    FROM ${aged_rows}
),
around AS (
    SELECT video_id, age_days, channel_id, published + age_days * 86400000000 AS target,
           max(captured) FILTER (captured <= published + age_days * 86400000000) AS t0,
           min(captured) FILTER (captured >= published + age_days * 86400000000) AS t1
    FROM captures
    GROUP BY ALL
),
readings AS (SELECT video_id, captured, max(view_count) AS views FROM captures GROUP BY ALL)
SELECT a.video_id, age_days, channel_id,
       CASE WHEN t0 = t1 THEN v0.views::DOUBLE
            ELSE v0.views + (v1.views - v0.views) * ((target - t0) / (t1 - t0)) END AS estimated_views,
       (t1 - t0) / 3600e6 AS span_hours
FROM around a
JOIN readings v0 ON v0.video_id = a.video_id AND v0.captured = t0
JOIN readings v1 ON v1.video_id = a.video_id AND v1.captured = t1
