SELECT endpoint, timezone('UTC', date_trunc('hour', timezone('UTC', called_at))) AS hour_start, count(*) AS calls,
       count(*) FILTER (outcome = 'timeout') AS timeouts, count(*) FILTER (outcome = 'http_error') AS http_errors,
       count(*) FILTER (outcome = 'damaged') AS damaged, count(*) FILTER (outcome = 'ok') / count(*) AS success_rate
FROM ${distinct_calls}
GROUP BY ALL
