SELECT nconst, tconst
FROM (SELECT nconst, unnest(string_split(nullif(knownfortitles, ''), ',')) AS tconst FROM name_basics)
WHERE tconst IN (SELECT tconst FROM title_basics)
