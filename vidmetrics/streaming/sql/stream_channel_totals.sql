WITH candidates AS ${sound_lines}
SELECT channel_id, count(*) AS videos, sum(view_count)::BIGINT AS views, sum(like_count)::BIGINT AS likes,
       sum(comment_count)::BIGINT AS comments, max(data_capture_timestamp_utc) AS last_captured_at
FROM ${newest_per_video}
GROUP BY channel_id
