WITH sightings AS (
    SELECT request_key, fetched_at, unnest(items).id.videoId AS video_id, true AS searched FROM search_pages
    UNION ALL
    SELECT request_key, fetched_at, unnest(items).contentDetails.videoId, false FROM playlist_item_pages
)
SELECT video_id, min(fetched_at) AS first_seen_at, first(request_key ORDER BY fetched_at, request_key) AS first_seen_in,
       bool_or(searched) AS in_search, bool_or(NOT searched) AS in_playlist
FROM sightings ANTI JOIN video_snapshots USING (video_id)
WHERE video_id IS NOT NULL
GROUP BY video_id
