WITH observations AS (
    SELECT video_id, fetched_at AS observed_at, max(view_count) AS view_count
    FROM ${payload_rows}
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(observed_at) OVER in_order AS previous_at, lag(view_count) OVER in_order AS previous_view_count,
       (view_count - previous_view_count) / ((epoch_us(observed_at) - epoch_us(previous_at)) / 3600e6) AS views_per_hour
FROM observations
WINDOW in_order AS (PARTITION BY video_id ORDER BY observed_at)
QUALIFY lead(observed_at) OVER in_order IS NULL
