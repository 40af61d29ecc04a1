WITH gains AS ${one_day_gains}
SELECT video_id, g.data_capture_date, g.channel_id, g.view_gain,
       median(before.view_gain)::DOUBLE AS baseline_gain, count(*)::INT AS baseline_days
FROM gains g JOIN gains before USING (video_id)
WHERE g.data_capture_date - before.data_capture_date BETWEEN 1 AND 7
GROUP BY video_id, g.data_capture_date, g.channel_id, g.view_gain
HAVING baseline_days >= 3 AND g.view_gain >= 100 AND g.view_gain >= 3 * baseline_gain
