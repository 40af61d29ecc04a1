WITH streamed AS (
    WITH candidates AS (
        SELECT p.* EXCLUDE (request_key, fetched_at, page_no, item_position, item), playlist_id, playlist_name,
               timezone('UTC', fetched_at)::DATE AS data_capture_date, fetched_at AS data_capture_timestamp_utc
        FROM ${payload_rows} p LEFT JOIN ${latest_video_performance} USING (video_id)
    )
    SELECT * EXCLUDE (recency) FROM ${valid_candidates}
),
candidates AS (
    FROM video_snapshots SEMI JOIN streamed USING (video_id, data_capture_date)
    UNION ALL BY NAME FROM streamed
)
FROM video_snapshots ANTI JOIN streamed USING (video_id, data_capture_date)
UNION ALL BY NAME FROM ${newest_per_day}
