SELECT profession, listed, row_number() OVER (ORDER BY listed DESC, profession) AS profession_id
FROM (
    SELECT profession, bool_or(listed) AS listed
    FROM (
        SELECT unnest(string_split(nullif(primaryprofession, ''), ',')) AS profession, true AS listed
        FROM name_basics
        UNION ALL
        SELECT category, false FROM title_principals WHERE category IS NOT NULL
    )
    GROUP BY profession
)
