SELECT * FROM ${valid_votes}
QUALIFY row_number() OVER (PARTITION BY user_id, tconst ORDER BY call_id DESC) = 1
