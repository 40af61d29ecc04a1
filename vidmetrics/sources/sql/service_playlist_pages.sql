SELECT request_key, page_no, fetched_at, from_json(items, '[{"id": "VARCHAR", "snippet": {"title": "VARCHAR"}}]') AS items
FROM fetched
WHERE endpoint = 'playlists'
