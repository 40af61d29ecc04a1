WITH run AS ${default_run}
FROM ${after_backfill}
