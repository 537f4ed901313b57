SELECT DISTINCT request_id, coalesce(len(segments) >= 2, false) AS parsed,
       '/' || segments[1] || '/' || segments[2] AS route, segments[3] AS id,
       coalesce(len(segments) >= 3, false) AS has_id
FROM (
    SELECT request_id,
           regexp_extract_all(
               regexp_replace(request.path, '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g'), '[^/]+'
           ) AS segments
    FROM requests
)
