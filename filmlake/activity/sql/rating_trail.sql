WITH votes AS (
    SELECT *, lag(rating) OVER same_voter AS previous_rating, lead(call_id) OVER same_voter AS replaced_by
    FROM ${valid_votes}
    WINDOW same_voter AS (PARTITION BY user_id, tconst ORDER BY call_id)
)
SELECT v.call_id, v.user_id, v.tconst, v.rating, v.previous_rating,
       coalesce(r.numvotes, 0) + count(*) AS numvotes,
       (coalesce(r.averagerating * r.numvotes::BIGINT, 0) + sum(standing.rating))::DOUBLE
           / nullif(coalesce(r.numvotes, 0) + count(*), 0) AS averagerating
FROM votes AS v
JOIN votes AS standing
  ON standing.tconst = v.tconst AND standing.call_id <= v.call_id
 AND (standing.replaced_by IS NULL OR standing.replaced_by > v.call_id)
LEFT JOIN title_ratings AS r ON r.tconst = v.tconst
GROUP BY v.call_id, v.user_id, v.tconst, v.rating, v.previous_rating, r.numvotes, r.averagerating
