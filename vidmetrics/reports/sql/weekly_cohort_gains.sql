WITH aged AS (SELECT *, date_trunc('week', publish_date)::DATE AS cohort_week FROM ${aged_rows}),
cohorts AS (SELECT cohort_week, count(DISTINCT video_id) AS cohort_videos FROM aged GROUP BY ALL)
SELECT cohort_week, (age_days // 7)::INT AS week_of_life, cohort_videos, count(DISTINCT video_id) AS observed_videos,
       sum(aged.view_gain)::BIGINT AS view_gain, sum(aged.view_gain) / observed_videos AS gain_per_video
FROM aged JOIN cohorts USING (cohort_week)
WHERE aged.view_gain IS NOT NULL AND age_days >= 0
GROUP BY cohort_week, week_of_life, cohort_videos
