WITH run AS ${default_run}
FROM ${ingested_rows}
