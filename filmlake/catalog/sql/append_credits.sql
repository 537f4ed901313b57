WITH older AS (
    SELECT tconst FROM title_basics WHERE startyear < 2018
), held AS (
    SELECT DISTINCT nconst, category, true AS held FROM ${merged_credits} WHERE tconst IN (FROM older)
), offered AS (
    SELECT *, row_number() OVER (PARTITION BY tconst, nconst, category, ordering) AS repetition
    FROM title_principals WHERE tconst NOT IN (FROM older)
)
SELECT tconst, ordering, nconst, category,
       CASE WHEN tconst NOT IN (SELECT tconst FROM title_basics) THEN 'unknown_title'
            WHEN nconst NOT IN (SELECT nconst FROM name_basics) THEN 'unknown_person'
            WHEN category IS NOT NULL AND held IS NULL THEN 'wrong_profession'
            WHEN category IS NOT NULL AND ordering IS NOT NULL AND repetition > 1 THEN 'duplicate'
            ELSE 'added' END AS outcome
FROM offered LEFT JOIN held USING (nconst, category)
