SELECT lookup_id, handle, channel_id, channel_name
FROM handle_lookups LEFT JOIN ${channel_records} ON request_key = handle
