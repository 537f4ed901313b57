WITH credits AS ${merged_credits}
SELECT t.tconst, primarytitle AS title,
       (SELECT count(*) FROM ${distinct_genres} AS g WHERE g.tconst = t.tconst) AS genre_count,
       averagerating, numvotes,
       (SELECT count(*) FROM title_akas WHERE titleid = t.tconst) AS version_count,
       (SELECT count(*) FROM credits AS c WHERE c.tconst = t.tconst) AS credit_count,
       (SELECT count(*) FROM omdb_data AS o WHERE o.tconst = t.tconst) AS extra_count,
       (SELECT count(DISTINCT e.tconst) FROM title_episode AS e WHERE parenttconst = t.tconst) AS episode_count,
       (SELECT first(primaryname ORDER BY ordering NULLS LAST, nconst)
        FROM credits AS c JOIN name_basics USING (nconst) WHERE c.tconst = t.tconst) AS first_billed
FROM title_basics AS t
LEFT JOIN title_ratings USING (tconst)
