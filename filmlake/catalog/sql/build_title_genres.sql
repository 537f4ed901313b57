SELECT tconst, genre, dense_rank() OVER (ORDER BY genre) AS genre_id
FROM (SELECT tconst, unnest(string_split(nullif(genres, ''), ',')) AS genre FROM title_basics)
