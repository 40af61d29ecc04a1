-- The items of each key's current listing in `pages`, numbered in listing order.
SELECT request_key, item, row_number() OVER (PARTITION BY request_key ORDER BY page_no, item_position) AS place
FROM ${listed_items}
JOIN (SELECT request_key, max(fetched_at) AS fetched_at FROM pages GROUP BY ALL) USING (request_key, fetched_at)
