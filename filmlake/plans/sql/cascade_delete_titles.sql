WITH dependent AS (
    SELECT titleid AS tconst, 'version' AS kind FROM title_akas
    UNION ALL SELECT tconst, 'rating' FROM title_ratings
    UNION ALL SELECT parenttconst, 'episode' FROM title_episode
    UNION ALL SELECT tconst, 'credit' FROM ${merged_credits}
    UNION ALL SELECT tconst, 'known_for' FROM ${build_known_for}
    UNION ALL SELECT tconst, 'extra' FROM omdb_data
    UNION ALL SELECT tconst, 'word' FROM wi
    UNION ALL SELECT tconst, 'vote' FROM ${current_votes}
    UNION ALL SELECT tconst, 'bookmark' FROM ${maintain_bookmarks}
)
SELECT asked.tconst, blocked,
       count(*) FILTER (kind = 'version') AS version_rows,
       count(*) FILTER (kind = 'rating') AS rating_rows,
       count(*) FILTER (kind = 'episode') AS episode_rows,
       count(*) FILTER (kind = 'credit') AS credit_rows,
       count(*) FILTER (kind = 'known_for') AS known_for_rows,
       count(*) FILTER (kind = 'extra') AS extra_rows,
       count(*) FILTER (kind = 'word') AS word_rows,
       count(*) FILTER (kind = 'vote') AS vote_rows,
       count(*) FILTER (kind = 'bookmark') AS bookmark_rows
FROM (SELECT tconst, coalesce(genres, '') <> '' AS blocked FROM title_basics WHERE startyear IS NULL) AS asked
LEFT JOIN dependent ON dependent.tconst = if(blocked, NULL, asked.tconst)
GROUP BY ALL
