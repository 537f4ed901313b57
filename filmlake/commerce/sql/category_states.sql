-- Takes each category's requests one at a time; "stored" is the category after a request.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY request_id) AS step
    FROM ${category_requests}
    WHERE category_id IS NOT NULL
),
states AS (
    SELECT DISTINCT category_id, 0::BIGINT AS step, NULL::BIGINT AS request_id, NULL::VARCHAR AS method,
           NULL::BOOLEAN AS succeeded, NULL::STRUCT(name VARCHAR, description VARCHAR, changed_by BIGINT) AS stored
    FROM steps
    UNION ALL
    SELECT r.category_id, r.step, r.request_id, r.method, (r.method = 'create') = (s.stored IS NULL),
           CASE
               WHEN r.method = 'delete' THEN NULL
               WHEN r.method = if(s.stored IS NULL, 'create', 'update')
                   THEN {name: r.name, description: r.description, changed_by: r.request_id}
               ELSE s.stored
           END
    FROM states AS s
    JOIN steps AS r ON r.category_id = s.category_id AND r.step = s.step + 1
)
SELECT * FROM states WHERE step > 0
