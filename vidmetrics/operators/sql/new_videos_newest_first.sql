WITH run AS ${default_run}
SELECT video_id, channel_id, video_title, published_at,
       row_number() OVER (PARTITION BY channel_id ORDER BY published_at DESC, video_id)::INT AS recency_rank,
       published_at = cutoff AS at_cutoff
FROM ${current_video_details} JOIN ${cutoffs} USING (channel_id)
WHERE published_at >= cutoff
