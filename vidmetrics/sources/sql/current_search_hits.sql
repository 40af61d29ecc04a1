WITH pages AS (FROM search_pages)
SELECT DISTINCT request_key AS channel_id, item.id.videoId AS video_id
FROM ${current_items}
WHERE item.id.videoId IS NOT NULL
