SELECT *
FROM (SELECT DISTINCT * FROM requests) AS logged
JOIN ${validate_requests} AS statuses USING (request_id)
JOIN ${parse_routes} AS routes USING (request_id)
