WITH wanted AS (
    SELECT DISTINCT tconst, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}]+')) AS word, field
    FROM (
        SELECT tconst, primarytitle AS body, 't' AS field FROM title_basics
        UNION ALL SELECT tconst, plot, 'p' FROM omdb_data WHERE plot <> 'N/A'
        UNION ALL SELECT tconst, characters, 'c' FROM title_principals
    )
    WHERE tconst IN (SELECT tconst FROM title_basics)
)
SELECT *, 'add' AS action FROM (FROM wanted EXCEPT SELECT tconst, word, field FROM wi)
UNION ALL
SELECT *, 'remove' FROM (SELECT tconst, word, field FROM wi EXCEPT FROM wanted)
