WITH run AS ${default_run}
SELECT *, strftime(timezone('UTC', cutoff), '%Y-%m-%dT%H:%M:%SZ') AS cutoff_text
FROM ${cutoffs}
