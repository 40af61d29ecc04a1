WITH RECURSIVE
held AS (SELECT DISTINCT playlist_id, video_id FROM ${playlist_memberships}),
links AS (SELECT DISTINCT a.playlist_id, b.playlist_id AS neighbour FROM held a JOIN held b USING (video_id)),
reached(playlist_id, origin) AS (
    SELECT playlist_id, playlist_id FROM ${channel_playlists}
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (playlist_id) WHERE origin < neighbour
),
members AS (SELECT playlist_id, min(origin) AS family_id FROM reached GROUP BY ALL),
families AS (
    SELECT family_id, count(DISTINCT playlist_id) AS family_playlists, count(DISTINCT video_id) AS family_videos
    FROM members LEFT JOIN held USING (playlist_id)
    GROUP BY ALL
)
FROM members JOIN families USING (family_id)
