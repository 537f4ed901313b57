WITH performers AS ${cast_credits}
SELECT a.nconst,
       row_number() OVER (PARTITION BY a.nconst ORDER BY count(*) DESC, b.primaryname, b.nconst)::INT AS place,
       b.nconst AS co_nconst, b.primaryname AS co_name, count(*) AS frequency
FROM (SELECT DISTINCT nconst, tconst FROM performers) AS a
JOIN performers AS b ON b.tconst = a.tconst AND b.nconst <> a.nconst
WHERE b.primaryname IS NOT NULL
GROUP BY a.nconst, b.nconst, b.primaryname
QUALIFY place <= 20
