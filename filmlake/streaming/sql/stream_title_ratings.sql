SELECT tconst, count(*) AS user_votes, coalesce(r.numvotes, 0) + count(*) AS numvotes,
       (coalesce(r.averagerating * r.numvotes::BIGINT, 0) + sum(rating))::DOUBLE
           / nullif(coalesce(r.numvotes, 0) + count(*), 0) AS averagerating
FROM ${current_votes} AS votes
LEFT JOIN title_ratings AS r USING (tconst)
GROUP BY tconst, r.numvotes, r.averagerating
