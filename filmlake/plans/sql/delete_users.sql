WITH dependent AS (
    SELECT user_id, 'account' AS kind FROM user_accounts
    UNION ALL SELECT user_id, 'search' FROM ${log_searches}
    UNION ALL SELECT user_id, 'vote' FROM ${current_votes}
    UNION ALL SELECT user_id, 'bookmark' FROM ${maintain_bookmarks}
)
SELECT user_id, count(*) FILTER (kind = 'account') > 0 AS found,
       count(*) FILTER (kind = 'search') AS search_rows,
       count(*) FILTER (kind = 'vote') AS vote_rows,
       count(*) FILTER (kind = 'bookmark') AS bookmark_rows
FROM (SELECT DISTINCT user_id FROM user_calls WHERE func = 'delete_user' AND user_id IS NOT NULL) AS asked
LEFT JOIN dependent USING (user_id)
GROUP BY user_id
