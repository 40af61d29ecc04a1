-- The run time of the named queries. Terms that need one read it from a table called `run`.
SELECT TIMESTAMPTZ '2024-01-30 12:00:00+00' AS run_time
