SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY primarytitle NULLS LAST, tconst)::INT AS place,
       tconst, primarytitle AS title
FROM ${keyword_hits} AS hits
JOIN title_basics USING (tconst)
WHERE func = 'query_match'
GROUP BY call_id, keywords, tconst, primarytitle
HAVING count(*) = len(keywords)
QUALIFY place <= 100
