SELECT DISTINCT call_id, a.*
FROM user_calls AS c
JOIN user_accounts AS a ON a.username = c.account.username
WHERE func = 'read_user'
