WITH ranked AS (
    SELECT channel_id, view_count, row_number() OVER biggest_first AS place,
           sum(view_count) OVER biggest_first AS so_far, sum(view_count) OVER (PARTITION BY channel_id) AS total
    FROM ${latest_video_performance}
    WHERE view_count > 0
    WINDOW biggest_first AS (PARTITION BY channel_id ORDER BY view_count DESC, video_id)
)
SELECT channel_id, count(*) AS videos, sum(view_count)::BIGINT AS views, max(view_count) / views AS top_video_share,
       min(place) FILTER (2 * so_far >= total) AS videos_for_half,
       min(place) FILTER (5 * so_far >= 4 * total) AS videos_for_80_percent
FROM ranked
GROUP BY channel_id
