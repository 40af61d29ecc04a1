SELECT * REPLACE (
    strftime(timezone('UTC', published_at), '%Y-%m-%dT%H:%M:%SZ') AS published_at,
    strftime(data_capture_date, '%Y-%m-%d') AS data_capture_date,
    replace(strftime(timezone('UTC', data_capture_timestamp_utc), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
        AS data_capture_timestamp_utc
)
FROM ${daily_rows} SEMI JOIN ${configured_ids} USING (channel_id)
