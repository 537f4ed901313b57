SELECT v.call_id, v.user_id, v.tconst, s.call_id AS search_call_id,
       epoch_us(v.call_time) - epoch_us(s.call_time) AS delay_micros
FROM user_calls AS v
JOIN user_calls AS s
  ON s.user_id = v.user_id AND s.call_time BETWEEN v.call_time - INTERVAL 30 MINUTE AND v.call_time
WHERE v.func = 'rate' AND s.func IN ('simple_search', 'name_search', 'structured_string_search')
QUALIFY row_number() OVER (PARTITION BY v.call_id ORDER BY s.call_time DESC, s.call_id DESC) = 1
