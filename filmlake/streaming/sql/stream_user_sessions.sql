WITH pauses AS (
    SELECT *, call_time - lag(call_time) OVER (PARTITION BY user_id ORDER BY call_time) AS pause
    FROM (SELECT DISTINCT call_id, user_id, call_time, func FROM user_calls WHERE user_id IS NOT NULL)
),
visits AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY call_time) AS visit
    FROM pauses
)
SELECT user_id, min(call_time) AS session_start, max(call_time) AS session_end, count(*) AS call_count,
       count(*) FILTER (func IN ('simple_search', 'name_search', 'structured_string_search')) AS search_count,
       count(*) FILTER (func = 'rate') AS rate_count,
       count(*) FILTER (func = 'create_bookmark') AS bookmark_count
FROM visits
GROUP BY user_id, visit
