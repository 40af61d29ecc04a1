SELECT request_key, page_no, fetched_at, from_json(items, '[{"id": {"videoId": "VARCHAR"}}]') AS items
FROM fetched
WHERE endpoint = 'search'
