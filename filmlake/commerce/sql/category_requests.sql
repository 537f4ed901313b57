WITH valid AS (
    SELECT request_id, request.method, try_cast(id AS BIGINT) AS category_id,
           if(request.method IN ('create', 'update'), request.body, '{}') AS body
    FROM ${checked_requests}
    WHERE status = '1 Ok' AND route = '/api/categories' AND request.method <> 'echo'
      AND (id IS NULL OR regexp_full_match(id, '[0-9]{1,18}'))
),
members AS (
    SELECT request_id,
           last(if(m.type = 'VARCHAR', m.value ->> '$', NULL) ORDER BY m.id) FILTER (m.key = 'name') AS name,
           last(if(m.type = 'VARCHAR', m.value ->> '$', NULL) ORDER BY m.id) FILTER (m.key = 'description')
               AS description
    FROM valid, json_each(body) AS m
    GROUP BY request_id
)
SELECT request_id, method, category_id, name, description FROM valid LEFT JOIN members USING (request_id)
