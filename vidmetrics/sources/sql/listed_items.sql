-- Every item of every distinct page of `pages`.
SELECT request_key, fetched_at, page_no, generate_subscripts(items, 1)::INT AS item_position, unnest(items) AS item
FROM (SELECT DISTINCT * FROM pages)
