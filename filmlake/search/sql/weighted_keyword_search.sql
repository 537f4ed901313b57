WITH known AS (SELECT * FROM wi SEMI JOIN title_basics USING (tconst)),
weights AS (
    SELECT word, ln((SELECT count(DISTINCT tconst) FROM known) / count(DISTINCT tconst)) AS weight
    FROM known
    GROUP BY word
)
SELECT call_id,
       row_number() OVER (
           PARTITION BY call_id ORDER BY round(sum(weight), 9) DESC, primarytitle NULLS LAST, tconst
       )::INT AS place,
       tconst, sum(weight) AS score
FROM ${keyword_hits} AS hits
JOIN title_basics USING (tconst)
JOIN weights USING (word)
WHERE func = 'query_best_match'
GROUP BY call_id, tconst, primarytitle
QUALIFY place <= 100
