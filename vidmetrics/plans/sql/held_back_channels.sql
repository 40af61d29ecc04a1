-- The ids of `directory` for which a listing is unfinished: one that every job needs, or one in `also_needed`.
WITH needed AS (
    SELECT channel_id, 'channels' AS endpoint, channel_id AS request_key FROM directory
    UNION ALL SELECT channel_id, 'playlists', channel_id FROM directory WHERE tracked
    UNION ALL SELECT channel_id, 'playlistItems', playlist_id FROM directory JOIN ${channel_playlists} USING (channel_id) WHERE tracked
    UNION ALL FROM also_needed
)
SELECT DISTINCT channel_id
FROM needed ANTI JOIN (FROM fetched WHERE ends) USING (endpoint, request_key)
WHERE request_key IS NOT NULL
