-- Every video payload with its place, its raw `item` and its typed fields.
WITH pages AS (FROM video_pages),
payloads AS (
    SELECT *, coalesce(item.contentDetails.duration, '') AS duration,
           list_transform(
               [item.statistics.likeCount, item.statistics.viewCount, item.statistics.commentCount],
               lambda text: CASE WHEN text IS NULL THEN 0
                                 WHEN regexp_full_match(text, '[0-9]+') THEN TRY_CAST(text AS BIGINT) END
           ) AS counters
    FROM ${listed_items}
)
SELECT request_key, fetched_at, page_no, item_position, item,
       item.id AS video_id, item.snippet.title AS video_title,
       item.snippet.channelId AS channel_id, item.snippet.channelTitle AS channel_name,
       CASE WHEN regexp_full_match(item.snippet.publishedAt, ${time_text_pattern})
            THEN TRY_CAST(item.snippet.publishedAt AS TIMESTAMPTZ) END AS published_at,
       CASE WHEN duration = '' THEN 0
            WHEN regexp_full_match(duration, 'P(\d+W)?(\d+D)?(T(\d+H)?(\d+M)?(\d+([.,]\d+)?S)?)?')
                 AND right(duration, 1) NOT IN ('P', 'T')
            THEN TRY_CAST(list_sum(list_transform(
                regexp_extract_all(duration, '[\d.,]+[WDHMS]'),
                lambda part: regexp_extract(part, '\d+')::HUGEINT
                             * MAP {'W': 604800, 'D': 86400, 'H': 3600, 'M': 60, 'S': 1}[right(part, 1)]
            )) AS BIGINT) END AS video_duration_seconds,
       counters[1] AS like_count, counters[2] AS view_count, counters[3] AS comment_count
FROM payloads
