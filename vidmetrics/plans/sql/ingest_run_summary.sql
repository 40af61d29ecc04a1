WITH run AS ${default_run},
found AS (
    SELECT channel_id, 'playlist' AS step FROM ${channel_playlists}
    UNION ALL SELECT channel_id, 'mapped' FROM ${new_memberships}
    UNION ALL SELECT channel_id, 'hit' FROM ${current_search_hits}
    UNION ALL SELECT channel_id, 'new' FROM ${new_hits}
    UNION ALL SELECT channel_id, 'batch' FROM ${ingested_rows}
),
channels AS (
    SELECT channel_id, c.tracked::BIGINT AS tracked,
           count(*) FILTER (c.tracked AND step = 'playlist') AS playlists,
           count(*) FILTER (c.tracked AND step = 'mapped') AS mapped_videos,
           count(*) FILTER (c.tracked AND step = 'hit') AS search_hits,
           count(*) FILTER (c.tracked AND step = 'new') AS new_videos,
           count(*) FILTER (c.tracked AND step = 'batch') AS batch_rows
    FROM ${configured_channel_directory} c LEFT JOIN found USING (channel_id)
    GROUP BY channel_id, c.tracked
)
SELECT 'channel' AS scope, * FROM channels
UNION ALL
SELECT 'total', 'ALL', coalesce(sum(COLUMNS(* EXCLUDE (channel_id))), 0)::BIGINT FROM channels
