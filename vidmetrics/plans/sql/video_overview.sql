FROM ${latest_video_performance}
JOIN (SELECT video_id, count(*) AS history_rows FROM video_snapshots GROUP BY video_id) USING (video_id)
