-- The typed snapshot row of each sound line.
WITH documents AS (SELECT CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS line FROM snapshot_lines),
fields AS (
    SELECT line,
           list_transform(
               ['video_duration_seconds', 'like_count', 'view_count', 'comment_count'],
               lambda name: CASE WHEN regexp_full_match(line ->> name, '[0-9]+')
                                 THEN TRY_CAST(line ->> name AS BIGINT) END
           ) AS numbers,
           list_transform(
               ['published_at', 'data_capture_timestamp_utc'],
               lambda name: CASE WHEN regexp_full_match(line ->> name, ${time_text_pattern})
                                 THEN TRY_CAST(line ->> name AS TIMESTAMPTZ) END
           ) AS instants
    FROM documents
    WHERE list_bool_and(list_transform(
        ['video_id', 'video_title', 'channel_name', 'channel_id', 'playlist_id', 'playlist_name'],
        lambda name: coalesce(json_type(line, name), 'NULL') IN ('VARCHAR', 'NULL')
    ))
),
candidates AS (
    SELECT line ->> 'video_id' AS video_id, line ->> 'video_title' AS video_title,
           line ->> 'channel_name' AS channel_name, line ->> 'channel_id' AS channel_id,
           line ->> 'playlist_id' AS playlist_id, line ->> 'playlist_name' AS playlist_name,
           instants[1] AS published_at, numbers[1] AS video_duration_seconds,
           numbers[2] AS like_count, numbers[3] AS view_count, numbers[4] AS comment_count,
           CASE WHEN regexp_full_match(line ->> 'data_capture_date', '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(line ->> 'data_capture_date' AS DATE) END AS data_capture_date,
           instants[2] AS data_capture_timestamp_utc
    FROM fields
)
SELECT * EXCLUDE (recency) FROM ${valid_candidates}
