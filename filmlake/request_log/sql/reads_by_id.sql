SELECT request_id, route, try_cast(id AS BIGINT) AS id
FROM ${checked_requests}
WHERE status = '1 Ok' AND request.method = 'read' AND regexp_full_match(id, '[0-9]{1,18}')
