WITH landed AS (
    SELECT 'channel_pages' AS page_table, * REPLACE (len(items) AS items) FROM channel_pages
    UNION ALL SELECT 'playlist_pages', * REPLACE (len(items) AS items) FROM playlist_pages
    UNION ALL SELECT 'playlist_item_pages', * REPLACE (len(items) AS items) FROM playlist_item_pages
    UNION ALL SELECT 'search_pages', * REPLACE (len(items) AS items) FROM search_pages
    UNION ALL SELECT 'video_pages', * REPLACE (len(items) AS items) FROM video_pages
)
SELECT page_table, request_key, fetched_at, count(*) AS page_count, (sum(copies) - count(*))::BIGINT AS repeated_pages,
       coalesce(sum(items), 0)::BIGINT AS item_count,
       CASE WHEN list(page_no::BIGINT ORDER BY page_no) <> range(count(*)) THEN 'gap'
            WHEN last(next_page_token ORDER BY page_no) <> '' THEN 'cut_short'
            ELSE 'complete' END AS status,
       fetched_at = max(fetched_at) OVER (PARTITION BY page_table, request_key) AS is_current
FROM (SELECT *, count(*) AS copies FROM landed GROUP BY ALL)
GROUP BY page_table, request_key, fetched_at
