SELECT date_trunc('hour', request_time) AS hour_start, status, count(*) AS request_count
FROM ${checked_requests}
GROUP BY ALL
