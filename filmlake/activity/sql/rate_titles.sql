WITH voted AS ${stream_title_ratings}
SELECT tconst, averagerating, numvotes FROM voted
UNION ALL
SELECT tconst, averagerating::DOUBLE, numvotes FROM title_ratings ANTI JOIN voted USING (tconst)
