SELECT request_time::DATE AS request_day, coalesce(route, '') AS route, status,
       status = '1 Ok' AND parsed AS accepted, count(*) AS request_count
FROM ${checked_requests}
GROUP BY ALL
