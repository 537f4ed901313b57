WITH pairs AS (
    SELECT user_id, tconst, arg_max(rating, call_id) AS rating, arg_max(call_time, call_id) AS rating_time,
           max(call_id) AS last_call, max(call_id) FILTER (received_time < '2025-03-01') AS stored_call
    FROM ${valid_votes}
    GROUP BY user_id, tconst
)
SELECT user_id, tconst, rating, rating_time,
       CASE WHEN stored_call IS NULL THEN 'inserted' WHEN last_call > stored_call THEN 'updated' ELSE 'kept' END
           AS action
FROM pairs
