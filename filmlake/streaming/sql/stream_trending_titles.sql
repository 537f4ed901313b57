SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, tconst)::INT AS place,
       tconst, count(*) AS call_count
FROM (SELECT DISTINCT call_id, tconst, call_time::DATE - unnest(range(7))::INT AS window_start FROM user_calls)
WHERE tconst IN (SELECT tconst FROM title_basics)
GROUP BY window_start, tconst
QUALIFY place <= 20
