WITH expected AS (
    SELECT video_id, latest_channel_id AS channel_id, max(data_capture_date) AS last_seen,
           unnest(generate_series(
               min(data_capture_date), least(publish_date + 27, DATE '2024-01-29'), INTERVAL 1 DAY
           ))::DATE AS day
    FROM ${aged_rows}
    GROUP BY video_id, latest_channel_id, publish_date
),
missed AS (
    SELECT *, day - row_number() OVER (PARTITION BY video_id ORDER BY day)::INT AS gap
    FROM expected e ANTI JOIN video_snapshots s ON s.video_id = e.video_id AND s.data_capture_date = e.day
)
SELECT video_id, min(day) AS gap_start, max(day) AS gap_end, channel_id, count(*)::INT AS missed_days,
       last_seen > max(day) AS resumed
FROM missed
GROUP BY video_id, channel_id, last_seen, gap
