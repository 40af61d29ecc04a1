WITH unstamped AS (FROM ${new_hits} LEFT JOIN ${new_memberships} USING (channel_id, video_id)),
candidates AS ${stamped_rows}
FROM ${newest_per_video}
