SELECT DISTINCT call_id,
       CASE
           WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 10 THEN 'bad_rating'
           WHEN tconst IS NULL OR tconst NOT IN (SELECT tconst FROM title_basics) THEN 'unknown_title'
           WHEN user_id IS NULL OR user_id NOT IN (SELECT user_id FROM user_accounts) THEN 'unknown_user'
           ELSE 'accepted'
       END AS outcome
FROM user_calls
WHERE func = 'rate'
