-- The items of each key's current listing in `pages`, at their places.
SELECT request_key AS subject, page_no, item_position, fetched_at, item
FROM ${listed_items}
JOIN (SELECT request_key, max(fetched_at) AS fetched_at FROM pages GROUP BY ALL) USING (request_key, fetched_at)
