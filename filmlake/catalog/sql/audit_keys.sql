SELECT rule_name,
       array_to_string([coalesce(part, '<null>') FOR part IN parts], '|') AS key_text,
       if(list_count(parts) < len(parts), 'null', 'repeat') AS problem,
       count(*) AS row_count
FROM (
    SELECT 'title_basics' AS rule_name, true AS is_primary, [tconst] AS parts FROM title_basics
    UNION ALL SELECT 'title_ratings', true, [tconst] FROM title_ratings
    UNION ALL SELECT 'title_episode', true, [tconst] FROM title_episode
    UNION ALL SELECT 'name_basics', true, [nconst] FROM name_basics
    UNION ALL SELECT 'title_akas', true, [titleid, ordering::VARCHAR] FROM title_akas
    UNION ALL SELECT 'wi', true, [tconst, word, field] FROM wi
    UNION ALL SELECT 'user_accounts', true, [user_id::VARCHAR] FROM user_accounts
    UNION ALL SELECT 'known_for', true, [nconst, tconst] FROM ${build_known_for}
    UNION ALL SELECT 'title_genre', true, [tconst, genre] FROM ${build_title_genres}
    UNION ALL SELECT 'credits', false, [tconst, nconst, profession, ordering::VARCHAR] FROM ${build_credits}
    UNION ALL SELECT 'username', false, [username] FROM user_accounts
    UNION ALL SELECT 'email', false, [email] FROM user_accounts
)
GROUP BY rule_name, is_primary, parts
HAVING if(problem = 'null', is_primary, count(*) > 1)
