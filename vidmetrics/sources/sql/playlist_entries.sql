WITH pages AS (FROM playlist_item_pages)
SELECT request_key AS playlist_id,
       row_number() OVER (PARTITION BY request_key ORDER BY place)::INT AS entry_position,
       item.contentDetails.videoId AS video_id,
       CASE WHEN regexp_full_match(item.contentDetails.videoPublishedAt, ${time_text_pattern})
            THEN TRY_CAST(item.contentDetails.videoPublishedAt AS TIMESTAMPTZ) END AS video_published_at
FROM ${current_items}
WHERE item.contentDetails.videoId IS NOT NULL
