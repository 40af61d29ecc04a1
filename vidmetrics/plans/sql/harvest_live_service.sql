WITH fetched AS MATERIALIZED ${service_pages},
run AS ${default_run},
channel_pages AS ${service_channel_pages},
playlist_pages AS ${service_playlist_pages},
playlist_item_pages AS ${service_entry_pages},
search_pages AS ${service_search_pages},
directory AS MATERIALIZED ${configured_channel_directory},
followed AS (FROM directory WHERE tracked),
listings AS (
    SELECT 'channels' AS endpoint, channel_id AS request_key FROM directory
    UNION SELECT unnest(['search', 'playlists']), channel_id FROM followed
    UNION SELECT 'playlistItems', playlist_id FROM followed JOIN ${channel_playlists} USING (channel_id)
    UNION SELECT 'playlistItems', uploads_playlist_id FROM followed WHERE uploads_playlist_id IS NOT NULL
),
videos AS (
    SELECT video_id FROM followed JOIN ${current_search_hits} USING (channel_id)
    UNION SELECT video_id FROM ${tracked_uploads} ANTI JOIN video_snapshots USING (video_id)
    UNION SELECT video_id FROM ${recent_rows}
)
SELECT endpoint, request_key, coalesce(arg_max(state, page_no), 'failed') AS state,
       coalesce(sum(attempts), 0)::BIGINT AS attempts, count(item_count) AS page_count,
       coalesce(sum(item_count), 0)::BIGINT AS item_count
FROM listings LEFT JOIN fetched USING (endpoint, request_key)
GROUP BY endpoint, request_key
UNION ALL
SELECT 'videos', video_id, if(landed, 'returned', 'absent'), NULL, NULL, landed::BIGINT
FROM (SELECT video_id, video_id IN (SELECT id FROM service_videos) AS landed FROM videos)
