SELECT isodow(publish_date)::INT AS weekday, hour(timezone('UTC', published_at))::INT AS publish_hour,
       count(*) AS videos, count(DISTINCT channel_id) AS channels,
       avg(view_count) AS mean_views, median(view_count)::DOUBLE AS median_views
FROM ${aged_rows}
WHERE age_days = 7
GROUP BY ALL
