WITH dependent AS (
    SELECT nconst, 'credit' AS kind FROM ${merged_credits}
    UNION ALL SELECT nconst, 'profession' FROM ${build_person_professions}
    UNION ALL SELECT nconst, 'known_for' FROM ${build_known_for}
    UNION ALL SELECT nconst, 'bookmark' FROM ${maintain_bookmarks}
),
asked AS (
    SELECT nconst, weighted_rating IS NOT NULL AS blocked
    FROM name_basics
    LEFT JOIN ${person_ratings} AS rated USING (nconst)
    WHERE coalesce(primaryprofession, '') = ''
)
SELECT asked.nconst, blocked,
       count(*) FILTER (kind = 'credit') AS credit_rows,
       count(*) FILTER (kind = 'profession') AS profession_rows,
       count(*) FILTER (kind = 'known_for') AS known_for_rows,
       count(*) FILTER (kind = 'bookmark') AS bookmark_rows
FROM asked
LEFT JOIN dependent ON dependent.nconst = if(blocked, NULL, asked.nconst)
GROUP BY ALL
