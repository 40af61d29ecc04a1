WITH run AS ${default_run}
FROM ${recent_rows}
