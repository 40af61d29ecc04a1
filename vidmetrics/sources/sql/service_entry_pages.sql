SELECT request_key, page_no, fetched_at,
       from_json(items, '[{"contentDetails": {"videoId": "VARCHAR", "videoPublishedAt": "VARCHAR"}}]') AS items
FROM fetched
WHERE endpoint = 'playlistItems'
