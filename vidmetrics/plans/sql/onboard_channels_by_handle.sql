WITH fetched AS MATERIALIZED ${service_pages},
channel_pages AS ${service_channel_pages},
playlist_pages AS ${service_playlist_pages},
playlist_item_pages AS ${service_entry_pages},
video_pages AS ${service_video_pages},
resolved AS MATERIALIZED (
    SELECT lookup_id, handle, ends IS NOT NULL AS answered, CASE WHEN ends THEN channel_id END AS channel_id
    FROM ${resolve_channel_handles}
    LEFT JOIN fetched ON request_key = handle AND handle <> '' AND endpoint = 'channels' AND ends
),
directory AS MATERIALIZED (
    WITH channel_config AS (SELECT channel_id AS channel_ids FROM resolved) FROM ${configured_channel_directory}
),
also_needed AS (SELECT channel_id, 'playlistItems', uploads_playlist_id FROM directory WHERE tracked),
held AS MATERIALIZED ${held_back_channels},
channel_config AS (SELECT channel_id AS channel_ids FROM directory ANTI JOIN held USING (channel_id)),
added AS MATERIALIZED ${preview_backfill_batch},
afterwards AS MATERIALIZED ${backfill_missing_videos}
SELECT lookup_id, handle, channel_id,
       CASE WHEN coalesce(handle, '') = '' THEN 'blank'
            WHEN NOT answered THEN 'failed'
            WHEN channel_id IS NULL THEN 'unknown'
            WHEN channel_id IN (FROM held) THEN 'held_back'
            WHEN NOT tracked THEN 'untracked'
            ELSE 'loaded' END AS status,
       if(channel_id IS NULL, NULL, (SELECT count(*) FROM added a WHERE a.channel_id = r.channel_id)) AS added_videos,
       if(channel_id IS NULL, NULL, (SELECT count(*) FROM afterwards a WHERE a.channel_id = r.channel_id)) AS table_rows
FROM resolved r LEFT JOIN directory USING (channel_id)
