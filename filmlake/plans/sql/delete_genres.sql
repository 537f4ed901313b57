SELECT genre, bool_or(titletype IS DISTINCT FROM 'episode') AS blocked,
       count(*) FILTER (titletype = 'episode') AS links_deleted,
       count(*) FILTER (titletype IS DISTINCT FROM 'episode') AS links_left
FROM ${build_title_genres} JOIN title_basics USING (tconst)
GROUP BY genre
