SELECT c.channel_id, times_listed, channel_name, uploads_playlist_id, channel_name IS NOT NULL AS tracked
FROM ${configured_ids} c LEFT JOIN ${channel_records} r ON r.request_key = c.channel_id
