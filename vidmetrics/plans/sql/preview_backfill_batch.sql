WITH run AS ${default_run}
FROM ${backfilled_rows}
