WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY data_capture_date) - row_number() OVER (
        PARTITION BY video_id, video_title, channel_name, playlist_id, playlist_name ORDER BY data_capture_date
    ) AS stretch
    FROM ${daily_rows}
),
stretches AS (
    SELECT video_id, video_title, channel_name, playlist_id, playlist_name, stretch,
           min(data_capture_date) AS valid_from, count(*) AS snapshots
    FROM days
    GROUP BY ALL
)
SELECT video_id, row_number() OVER in_order::INT AS version, video_title, channel_name, playlist_id, playlist_name,
       valid_from, lead(valid_from) OVER in_order AS valid_to, snapshots
FROM stretches
WINDOW in_order AS (PARTITION BY video_id ORDER BY valid_from)
