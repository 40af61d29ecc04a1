WITH candidates AS ${latest_video_performance},
playlists AS (
    SELECT channel_id, coalesce(playlist_id, '(none)') AS playlist_id,
           first(playlist_name ORDER BY recency) AS playlist_name, count(*) AS videos,
           sum(view_count)::BIGINT AS views, sum(like_count)::BIGINT AS likes, sum(comment_count)::BIGINT AS comments
    FROM ${valid_candidates}
    GROUP BY 1, 2
)
SELECT *, views / nullif(sum(views) OVER (PARTITION BY channel_id), 0) AS view_share,
       rank() OVER (PARTITION BY channel_id ORDER BY views DESC)::INT AS view_rank
FROM playlists
