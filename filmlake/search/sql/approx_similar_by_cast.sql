WITH casts AS (
    SELECT *, count(*) OVER (PARTITION BY tconst) AS size
    FROM (SELECT DISTINCT tconst, nconst FROM ${cast_credits})
    QUALIFY size >= 2
)
SELECT a.tconst, b.tconst AS similar_tconst, count(*) / (a.size + b.size - count(*)) AS overlap
FROM casts AS a
JOIN casts AS b ON b.nconst = a.nconst AND b.tconst <> a.tconst
GROUP BY a.tconst, b.tconst, a.size, b.size
HAVING overlap >= 0.5
QUALIFY row_number() OVER (PARTITION BY a.tconst ORDER BY overlap DESC, b.tconst) <= 20
