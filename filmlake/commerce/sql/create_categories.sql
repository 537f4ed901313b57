SELECT request_id,
       (SELECT coalesce(max(category_id), 0) FROM ${maintain_categories}) + row_number() OVER (ORDER BY request_id)
           AS category_id,
       name, description
FROM ${category_requests} AS asked
WHERE method = 'create' AND asked.category_id IS NULL
