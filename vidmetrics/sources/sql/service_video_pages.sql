SELECT id AS request_key, 0 AS page_no, 0 AS fetched_at, [struct_pack(id, snippet, contentDetails, statistics)] AS items
FROM service_videos
