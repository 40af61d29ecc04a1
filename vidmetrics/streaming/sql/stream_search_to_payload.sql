WITH hits AS (
    SELECT request_key AS channel_id, fetched_at AS searched_at, unnest(items).id.videoId AS video_id FROM search_pages
)
SELECT h.channel_id, searched_at, h.video_id, min(p.fetched_at) AS detail_at,
       (epoch_us(detail_at) - epoch_us(searched_at)) / 1e6 AS wait_seconds
FROM hits h
LEFT JOIN ${payload_rows} p
       ON p.video_id = h.video_id AND p.fetched_at BETWEEN searched_at AND searched_at + INTERVAL 1 HOUR
WHERE h.video_id IS NOT NULL
GROUP BY h.channel_id, searched_at, h.video_id
