SELECT channel_id, c.channel_name, count(video_id) AS total_videos,
       count(video_id) FILTER (video_id IN (SELECT video_id FROM video_snapshots)) AS stored_videos,
       count(video_id) FILTER (video_id NOT IN (SELECT video_id FROM video_snapshots)) AS missing_videos
FROM ${configured_channel_directory} c LEFT JOIN ${tracked_uploads} USING (channel_id)
WHERE tracked
GROUP BY channel_id, c.channel_name
