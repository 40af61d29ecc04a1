WITH missing AS (
    SELECT *, (row_number() OVER (PARTITION BY channel_id ORDER BY entry_position) + 49) // 50 AS request_no
    FROM ${tracked_uploads} ANTI JOIN video_snapshots USING (video_id)
)
SELECT channel_id, request_no::INT AS request_no, count(*)::INT AS id_count,
       string_agg(video_id, ',' ORDER BY entry_position) AS request_key
FROM missing
GROUP BY ALL
