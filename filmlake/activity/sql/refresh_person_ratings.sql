WITH fresh AS (
    SELECT nconst, sum(averagerating * numvotes) / nullif(sum(numvotes), 0) AS rating
    FROM ${merged_credits} AS credits
    JOIN ${rate_titles} AS ratings USING (tconst)
    GROUP BY nconst
)
SELECT nconst, stored.weighted_rating AS previous_rating,
       coalesce(fresh.rating, stored.weighted_rating) AS weighted_rating
FROM ${person_ratings} AS stored
FULL JOIN fresh USING (nconst)
WHERE coalesce(fresh.rating, stored.weighted_rating) IS NOT NULL
