SELECT 'channel_pages' AS page_table, * EXCLUDE (item), item.id AS item_id, item.snippet.title AS title
FROM (WITH pages AS (FROM channel_pages) FROM ${placed_current_items})
UNION ALL
SELECT 'playlist_pages', * EXCLUDE (item), item.id, item.snippet.title
FROM (WITH pages AS (FROM playlist_pages) FROM ${placed_current_items})
UNION ALL
SELECT 'playlist_item_pages', * EXCLUDE (item), item.contentDetails.videoId, NULL
FROM (WITH pages AS (FROM playlist_item_pages) FROM ${placed_current_items})
UNION ALL
SELECT 'search_pages', * EXCLUDE (item), item.id.videoId, NULL
FROM (WITH pages AS (FROM search_pages) FROM ${placed_current_items})
UNION ALL
SELECT 'video_pages', item.id, page_no, item_position, fetched_at, item.id, item.snippet.title
FROM (WITH pages AS (FROM video_pages) FROM ${listed_items})
WHERE item.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item.id ORDER BY fetched_at DESC, request_key, page_no, item_position) = 1
