WITH likes AS (
    SELECT user_id, tconst, count(*) OVER (PARTITION BY tconst) AS fans FROM ${current_votes} WHERE rating >= 7
)
SELECT a.tconst, row_number() OVER (PARTITION BY a.tconst ORDER BY count(*) DESC, b.tconst)::INT AS place,
       b.tconst AS other_tconst, count(*) AS both_count, count(*) / a.fans AS confidence
FROM likes AS a
JOIN likes AS b ON b.user_id = a.user_id AND b.tconst <> a.tconst
GROUP BY a.tconst, a.fans, b.tconst
HAVING count(*) >= 2
QUALIFY place <= 20
