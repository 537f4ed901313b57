SELECT nconst, row_number() OVER (PARTITION BY nconst ORDER BY count(*) DESC, word)::INT AS place,
       word, count(*) AS frequency
FROM (SELECT DISTINCT nconst, tconst FROM ${merged_credits}) AS credited
JOIN wi USING (tconst)
GROUP BY nconst, word
QUALIFY place <= 10
