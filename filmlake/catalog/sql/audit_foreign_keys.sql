SELECT rule_name, missing_value, count(*) AS row_count
FROM (
    SELECT 'title_akas.titleid' AS rule_name, 'title' AS kind, titleid AS missing_value FROM title_akas
    UNION ALL SELECT 'title_ratings.tconst', 'title', tconst FROM title_ratings
    UNION ALL SELECT 'title_crew.tconst', 'title', tconst FROM title_crew
    UNION ALL SELECT 'title_episode.parenttconst', 'title', parenttconst FROM title_episode
    UNION ALL SELECT 'title_principals.tconst', 'title', tconst FROM title_principals
    UNION ALL SELECT 'wi.tconst', 'title', tconst FROM wi
    UNION ALL SELECT 'omdb_data.tconst', 'title', tconst FROM omdb_data
    UNION ALL SELECT 'user_calls.tconst', 'title', tconst FROM user_calls
    UNION ALL SELECT 'title_principals.nconst', 'person', nconst FROM title_principals
    UNION ALL SELECT 'user_calls.nconst', 'person', nconst FROM user_calls
    UNION ALL SELECT 'user_calls.user_id', 'user', user_id::VARCHAR FROM user_calls
) AS mentions
ANTI JOIN (
    SELECT 'title' AS kind, tconst AS missing_value FROM title_basics
    UNION ALL SELECT 'person', nconst FROM name_basics
    UNION ALL SELECT 'user', user_id::VARCHAR FROM user_accounts
) AS parents USING (kind, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
