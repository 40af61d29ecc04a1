WITH tagged AS (
    SELECT DISTINCT video_id, channel_id, view_count,
           lower(unnest(regexp_extract_all(video_title, '#([\p{L}\p{M}\p{Nd}_]+)', 1))) AS hashtag
    FROM ${latest_video_performance}
)
SELECT hashtag, count(*) AS videos, count(DISTINCT channel_id) AS channels, sum(view_count)::BIGINT AS views,
       first(video_id ORDER BY view_count DESC, video_id) AS top_video_id
FROM tagged
GROUP BY hashtag
