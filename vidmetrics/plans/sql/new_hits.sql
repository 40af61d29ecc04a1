-- The tracked channels' search hits that were published since the cutoff, with their payload.
SELECT c.channel_id, c.channel_name, p.* EXCLUDE (channel_id, channel_name)
FROM ${configured_channel_directory} c
JOIN ${cutoffs} USING (channel_id)
JOIN ${current_search_hits} h USING (channel_id)
JOIN ${current_video_details} p ON p.video_id = h.video_id
WHERE tracked AND published_at >= cutoff
