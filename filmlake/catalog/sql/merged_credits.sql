SELECT *
FROM (
    SELECT tconst, ordering, nconst, category, characters FROM title_principals
    UNION ALL
    SELECT tconst, NULL, nconst, category, NULL
    FROM (
        SELECT tconst, unnest(string_split(nullif(directors, ''), ',')) AS nconst, 'director' AS category
        FROM title_crew
        UNION ALL
        SELECT tconst, unnest(string_split(nullif(writers, ''), ',')), 'writer' FROM title_crew
    ) AS crew
    WHERE NOT EXISTS (
        SELECT 1 FROM title_principals AS p
        WHERE p.tconst = crew.tconst AND p.nconst = crew.nconst AND p.category = crew.category
          AND p.ordering IS NULL
    )
)
WHERE nconst IN (SELECT nconst FROM name_basics)
