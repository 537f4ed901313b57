SELECT a.word, row_number() OVER (PARTITION BY a.word ORDER BY count(*) DESC, b.word)::INT AS place,
       b.word AS related_word, count(*) AS frequency
FROM (SELECT DISTINCT word, tconst FROM wi) AS a
JOIN wi AS b ON b.tconst = a.tconst AND b.word <> a.word
GROUP BY a.word, b.word
QUALIFY place <= 10
