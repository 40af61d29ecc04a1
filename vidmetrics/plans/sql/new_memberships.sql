-- Each video's first playlist per channel, among the entries dated since the channel's cutoff.
SELECT channel_id, video_id, playlist_id, playlist_name
FROM ${playlist_memberships} JOIN ${cutoffs} USING (channel_id)
WHERE video_published_at >= cutoff
QUALIFY row_number() OVER (PARTITION BY channel_id, video_id ORDER BY playlist_position) = 1
