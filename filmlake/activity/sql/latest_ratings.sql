SELECT user_id, tconst, rating, call_time AS rating_time, call_id FROM ${current_votes}
