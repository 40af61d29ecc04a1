WITH listings AS (
    SELECT request_key AS playlist_id, fetched_at,
           list_distinct(flatten(list(list_transform(coalesce(items, []), lambda item: item.contentDetails.videoId))))
               AS videos
    FROM playlist_item_pages
    GROUP BY request_key, fetched_at
),
steps AS (
    SELECT *, lag(fetched_at) OVER in_order AS previous_fetched_at, lag(videos) OVER in_order AS previous_videos
    FROM listings
    WINDOW in_order AS (PARTITION BY playlist_id ORDER BY fetched_at)
)
SELECT playlist_id, fetched_at, video_id, previous_fetched_at,
       CASE WHEN list_contains(videos, video_id) THEN 'added' ELSE 'removed' END AS change
FROM (SELECT *, unnest(list_concat(videos, previous_videos)) AS video_id FROM steps)
WHERE list_contains(videos, video_id) <> list_contains(previous_videos, video_id)
