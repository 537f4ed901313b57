WITH votes AS ${current_votes},
genres AS ${distinct_genres},
scores AS (
    SELECT user_id, other.tconst, count(*) AS score
    FROM votes
    JOIN genres AS liked USING (tconst)
    JOIN genres AS other USING (genre)
    WHERE rating >= 7
    GROUP BY user_id, other.tconst
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, primarytitle NULLS LAST, tconst)::INT AS place,
       tconst, score
FROM scores
JOIN title_basics USING (tconst)
ANTI JOIN votes USING (user_id, tconst)
QUALIFY place <= 20
