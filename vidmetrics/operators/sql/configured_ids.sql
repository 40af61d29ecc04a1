SELECT channel_id, count(*) AS times_listed
FROM (
    SELECT trim(unnest(string_split(channel_ids, ',')), ' ' || chr(9) || chr(10) || chr(13)) AS channel_id
    FROM channel_config
)
WHERE channel_id <> ''
GROUP BY ALL
