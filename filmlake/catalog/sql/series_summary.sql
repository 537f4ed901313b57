WITH rated AS (
    SELECT parenttconst, count(*) AS rated_episodes,
           sum(averagerating * numvotes::BIGINT)::DOUBLE / sum(numvotes) AS weighted_rating,
           first(tconst ORDER BY averagerating DESC, numvotes DESC, tconst) AS best_episode
    FROM (SELECT DISTINCT parenttconst, tconst FROM title_episode) AS episodes
    JOIN title_ratings USING (tconst)
    WHERE averagerating IS NOT NULL AND numvotes > 0
    GROUP BY parenttconst
)
SELECT t.tconst, primarytitle AS title, count(DISTINCT e.tconst) AS episode_count,
       count(DISTINCT seasonnumber) AS season_count, coalesce(rated_episodes, 0) AS rated_episodes,
       weighted_rating, best_episode
FROM title_episode AS e
JOIN title_basics AS t ON t.tconst = e.parenttconst
LEFT JOIN rated USING (parenttconst)
GROUP BY ALL
