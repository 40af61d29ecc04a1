WITH pages AS (FROM channel_pages)
SELECT request_key, item.id AS channel_id, item.snippet.title AS channel_name,
       item.contentDetails.relatedPlaylists.uploads AS uploads_playlist_id
FROM ${current_items}
WHERE place = 1
