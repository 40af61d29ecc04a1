WITH requests AS (
    SELECT DISTINCT request_key, fetched_at, page_no, unnest(string_split(request_key, ',')) AS video_id
    FROM video_pages
),
returned AS (SELECT video_id, max(fetched_at) AS last_returned_at FROM ${payload_rows} GROUP BY ALL)
SELECT video_id, last_returned_at, min(fetched_at) AS missing_since, count(*) AS unanswered_requests,
       channel_id, view_count AS last_view_count
FROM requests LEFT JOIN returned USING (video_id) LEFT JOIN ${latest_video_performance} USING (video_id)
WHERE video_id <> '' AND (last_returned_at IS NULL OR fetched_at > last_returned_at)
GROUP BY ALL
