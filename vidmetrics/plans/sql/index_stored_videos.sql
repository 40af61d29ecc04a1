SELECT video_id, min(data_capture_date) AS first_capture_date, max(data_capture_date) AS last_capture_date,
       bool_or((data_capture_timestamp_utc AT TIME ZONE 'UTC')::DATE <> data_capture_date) AS misdated
FROM ${upsert_staged_rows}
GROUP BY video_id
