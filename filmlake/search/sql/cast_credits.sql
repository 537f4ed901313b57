SELECT tconst, nconst, primaryname
FROM title_principals
JOIN name_basics USING (nconst)
WHERE category IN ('actor', 'actress')
