WITH uploads AS (
    SELECT channel_id, timezone('UTC', published_at)::DATE AS day,
           (epoch_us(published_at) - lag(epoch_us(published_at)) OVER (PARTITION BY channel_id ORDER BY published_at))
               / 1e6 AS gap,
           day - dense_rank() OVER (PARTITION BY channel_id ORDER BY day)::INT AS streak
    FROM ${latest_video_performance}
),
streaks AS (SELECT *, count(DISTINCT day) OVER (PARTITION BY channel_id, streak) AS streak_days FROM uploads)
SELECT channel_id, count(*) AS videos, median(gap) AS median_gap_seconds, max(gap) AS longest_gap_seconds,
       count(DISTINCT day) AS publish_days, max(streak_days) AS longest_streak_days
FROM streaks
GROUP BY channel_id
