SELECT call_id,
       row_number() OVER (PARTITION BY call_id ORDER BY count(*) DESC, primarytitle NULLS LAST, tconst)::INT AS place,
       tconst, primarytitle AS title, count(*) AS rank
FROM ${keyword_hits} AS hits
JOIN title_basics USING (tconst)
WHERE func = 'query_best_match'
GROUP BY call_id, tconst, primarytitle
QUALIFY place <= 100
