WITH fetched AS MATERIALIZED ${service_pages},
channel_pages AS ${service_channel_pages},
playlist_pages AS ${service_playlist_pages},
playlist_item_pages AS ${service_entry_pages},
video_pages AS ${service_video_pages},
search_pages AS ${service_search_pages},
directory AS MATERIALIZED ${configured_channel_directory},
also_needed AS (SELECT channel_id, 'search', channel_id FROM directory WHERE tracked),
cleared AS (SELECT channel_id AS channel_ids FROM directory ANTI JOIN ${held_back_channels} USING (channel_id)),
ingested AS MATERIALIZED (WITH channel_config AS (FROM cleared) FROM ${ingest_new_videos})
FROM (
    WITH video_snapshots AS (FROM ingested),
    run AS (SELECT run_time + INTERVAL 30 MINUTE AS run_time FROM ${default_run})
    FROM ${after_refresh}
)
