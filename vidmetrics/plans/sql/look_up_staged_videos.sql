FROM ${latest_video_performance} SEMI JOIN snapshot_stage USING (video_id)
