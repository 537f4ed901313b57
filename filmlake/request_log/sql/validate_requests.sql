-- json_valid lets trailing commas, NaN and any depth pass, so the body without its strings is checked too.
WITH fields AS (
    SELECT DISTINCT request_id, request IS NULL AS absent, request.method, request.path, request.body,
           regexp_replace(request.path, '[\p{Z}\t-\r\x{85}]', '', 'g') AS bare_path,
           regexp_replace(request.date, '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g') AS seconds,
           regexp_replace(request.body, '"(?:[^"\\]|\\.)*"', '0', 'g') AS bare_body
    FROM requests
),
depths AS (
    SELECT request_id, max(depth) AS depth
    FROM (
        SELECT request_id, sum(if(bracket IN ('[', '{'), 1, -1)) OVER (PARTITION BY request_id ORDER BY i) AS depth
        FROM (SELECT request_id, regexp_extract_all(bare_body, '[\[\]{}]') AS brackets FROM fields),
             unnest(brackets) WITH ORDINALITY AS b(bracket, i)
    )
    GROUP BY request_id
),
checked AS (
    SELECT *, concat_ws(', ',
        if(method NOT IN ('create', 'read', 'update', 'delete', 'echo'), 'illegal method', NULL),
        CASE WHEN coalesce(bare_path, '') = '' THEN 'missing path' WHEN path NOT LIKE '/%' THEN 'invalid path' END,
        CASE
            WHEN coalesce(seconds, '') = '' THEN 'missing date'
            WHEN NOT regexp_full_match(seconds, '[+-]?[0-9]+') OR try_cast(seconds AS BIGINT) IS NULL
                THEN 'illegal date'
        END,
        CASE
            WHEN lower(method) NOT IN ('create', 'update', 'echo') THEN NULL
            WHEN coalesce(body, '') = '' THEN 'missing body'
            WHEN lower(method) = 'echo' THEN NULL
            WHEN NOT json_valid(body) OR regexp_matches(bare_body, '(?i),\s*[\]}]|nan|inf') OR depth > 64
                THEN 'illegal body'
        END) AS issues
    FROM fields
    LEFT JOIN depths USING (request_id)
)
SELECT request_id,
       CASE
           WHEN absent THEN '4 Missing method, missing path, missing date'
           WHEN coalesce(method, '') = '' THEN 'missing method'
           WHEN issues = '' THEN '1 Ok'
           ELSE '4 ' || issues
       END AS status
FROM checked
