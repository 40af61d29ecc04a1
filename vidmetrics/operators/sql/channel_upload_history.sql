SELECT channel_id, channel_name, video_id FROM ${tracked_uploads}
