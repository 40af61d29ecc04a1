WITH fields AS (
    SELECT request_key, fetched_at, page_no, item_position, video_id, unnest([
        ('video_id', video_id IS NULL, item.id),
        ('video_title', video_title IS NULL, item.snippet.title),
        ('channel_name', channel_name IS NULL, item.snippet.channelTitle),
        ('channel_id', channel_id IS NULL, item.snippet.channelId),
        ('published_at', published_at IS NULL, item.snippet.publishedAt),
        ('video_duration_seconds', video_duration_seconds IS NULL, item.contentDetails.duration),
        ('like_count', like_count IS NULL, item.statistics.likeCount),
        ('view_count', view_count IS NULL, item.statistics.viewCount),
        ('comment_count', comment_count IS NULL, item.statistics.commentCount)
    ]::STRUCT(field VARCHAR, failed BOOLEAN, raw_value VARCHAR)[], recursive := true)
    FROM ${payload_rows}
)
SELECT request_key, fetched_at, page_no, item_position, field, video_id,
       CASE WHEN raw_value IS NULL THEN 'missing' ELSE 'malformed' END AS problem, raw_value
FROM fields
WHERE failed
