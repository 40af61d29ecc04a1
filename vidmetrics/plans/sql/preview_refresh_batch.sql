WITH run AS ${default_run}
FROM ${refreshed_rows}
