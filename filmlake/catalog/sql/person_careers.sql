WITH jobs AS (
    SELECT DISTINCT nconst, tconst, category, startyear, numvotes
    FROM ${merged_credits} AS credits
    JOIN title_basics USING (tconst)
    LEFT JOIN title_ratings USING (tconst)
)
SELECT nconst, primaryname, count(DISTINCT tconst) AS title_count,
       min(startyear) AS first_year, max(startyear) AS last_year,
       first(category ORDER BY held DESC, category) FILTER (category IS NOT NULL) AS main_category,
       first(tconst ORDER BY numvotes DESC, tconst) FILTER (numvotes IS NOT NULL) AS top_tconst
FROM (SELECT *, count(*) OVER (PARTITION BY nconst, category) AS held FROM jobs) AS counted
JOIN name_basics USING (nconst)
GROUP BY nconst, primaryname
