WITH pages AS (FROM playlist_pages),
first_places AS (
    FROM ${current_items}
    WHERE item.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_key, item.id ORDER BY place) = 1
)
SELECT request_key AS channel_id, item.id AS playlist_id, item.snippet.title AS playlist_name,
       row_number() OVER (PARTITION BY request_key ORDER BY place)::INT AS playlist_position
FROM first_places
