SELECT DISTINCT tconst, unnest(string_split(nullif(genres, ''), ',')) AS genre FROM title_basics
