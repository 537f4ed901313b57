SELECT DISTINCT func, search_text, '%' || lower(search_text) || '%' AS pattern
FROM user_calls
WHERE search_text IS NOT NULL
