SELECT *
FROM (
    SELECT 'title_basics' AS table_name, tconst AS row_key,
           if(regexp_matches(genres, '[^,]{51}'), 'genre', '') AS violations
    FROM title_basics
    UNION ALL
    SELECT 'name_basics', nconst, concat_ws(',',
        if(regexp_matches(knownfortitles, '[^,]{21}'), 'known_for', NULL),
        if(regexp_matches(primaryprofession, '[^,]{51}'), 'profession', NULL))
    FROM name_basics
    UNION ALL
    SELECT 'title_crew', tconst,
           if(regexp_matches(directors, '[^,]{21}') OR regexp_matches(writers, '[^,]{21}'), 'person', '')
    FROM title_crew
    UNION ALL
    SELECT 'omdb_data', tconst, if(length(poster) > 200, 'poster', '') FROM omdb_data
    UNION ALL
    SELECT 'user_calls', call_id::VARCHAR, concat_ws(',',
        if(length(account.email) > 50, 'email', NULL),
        if(rating < 1 OR rating > 10, 'rating', NULL),
        if(func = 'create_user' AND (account.username || account.email || account.password_hash) IS NULL,
           'required', NULL),
        if(func = 'create_bookmark' AND coalesce(tconst, nconst) IS NULL, 'target', NULL),
        if(length(account.username) > 20, 'username', NULL))
    FROM user_calls
)
WHERE violations <> ''
