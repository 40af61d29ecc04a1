WITH run AS ${default_run}
SELECT u.channel_id, u.video_id, cutoff, published_at,
       CASE WHEN p.video_id IS NULL THEN 'no_payload'
            WHEN video_title IS NULL OR published_at IS NULL OR video_duration_seconds IS NULL
                 OR like_count IS NULL OR view_count IS NULL OR comment_count IS NULL THEN 'invalid'
            WHEN published_at < cutoff THEN 'below_cutoff'
            WHEN h.video_id IS NULL THEN 'not_in_search'
            ELSE 'awaiting_ingest' END AS cause
FROM ${tracked_uploads} u
JOIN ${cutoffs} USING (channel_id)
LEFT JOIN ${current_video_details} p ON p.video_id = u.video_id
LEFT JOIN ${current_search_hits} h ON h.video_id = u.video_id AND h.channel_id = u.channel_id
WHERE u.video_id NOT IN (SELECT video_id FROM video_snapshots)
