SELECT DISTINCT call_id, call_time, received_time, user_id, tconst, rating
FROM user_calls
WHERE func = 'rate' AND rating BETWEEN 1 AND 10
  AND user_id IN (SELECT user_id FROM user_accounts)
  AND tconst IN (SELECT tconst FROM title_basics)
