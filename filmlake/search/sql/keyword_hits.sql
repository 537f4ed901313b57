SELECT DISTINCT call_id, func, keywords, word, tconst
FROM (SELECT call_id, func, keywords, unnest(keywords) AS word FROM user_calls) AS asked
JOIN wi USING (word)
