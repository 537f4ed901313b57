SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY word)::INT AS place, word, count(*) AS frequency
FROM (SELECT DISTINCT call_id, keywords, tconst FROM ${keyword_hits} WHERE func = 'query_word_to_words') AS hits
JOIN wi USING (tconst)
WHERE list_count(keywords) = len(keywords) AND NOT list_contains(keywords, word)
GROUP BY call_id, word
QUALIFY place <= 100
