WITH failures AS (
    SELECT *, called_at > lag(called_at) OVER (PARTITION BY endpoint ORDER BY called_at) + INTERVAL 60 SECOND AS opens
    FROM ${distinct_calls}
    WHERE outcome <> 'ok'
)
SELECT endpoint, min(called_at) AS started_at, max(called_at) AS ended_at, count(*) AS failed_calls,
       count(DISTINCT request_key) AS request_keys
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY endpoint ORDER BY called_at) AS burst FROM failures)
GROUP BY endpoint, burst
