SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY averagerating DESC, numvotes DESC, tconst)::INT AS place,
       tconst, primarytitle AS title, averagerating, numvotes
FROM ${distinct_genres} AS g
JOIN title_basics USING (tconst)
JOIN title_ratings USING (tconst)
WHERE averagerating IS NOT NULL AND numvotes >= 100
QUALIFY place <= 20
