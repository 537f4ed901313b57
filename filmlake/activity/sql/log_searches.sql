SELECT user_id, call_time AS search_time, arg_min(search_term, call_id) AS search_term
FROM (
    SELECT *,
           if(func = 'structured_string_search',
              concat('Title: ' || filters.title || '; ', 'Plot: ' || filters.plot || '; ',
                     'Characters: ' || filters.characters || '; ', 'Person: ' || filters.name),
              search_text) AS search_term
    FROM user_calls
    WHERE func IN ('simple_search', 'name_search', 'structured_string_search')
)
WHERE search_term IS NOT NULL AND user_id IN (SELECT user_id FROM user_accounts)
GROUP BY user_id, call_time
