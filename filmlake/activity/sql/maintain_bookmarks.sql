-- Takes each owner's calls one at a time, carrying their bookmarks along as a list.
WITH RECURSIVE valid AS (
    SELECT DISTINCT call_id, call_time, func, user_id, tconst, nconst,
           if(func = 'create_bookmark', call_id, bookmark_id) AS id
    FROM user_calls
    WHERE func = 'delete_bookmark'
       OR func IN ('create_bookmark', 'update_bookmark') AND coalesce(tconst, nconst) IS NOT NULL
      AND (tconst IS NULL OR tconst IN (SELECT tconst FROM title_basics))
      AND (nconst IS NULL OR nconst IN (SELECT nconst FROM name_basics))
),
steps AS MATERIALIZED (
    SELECT c.* EXCLUDE (user_id), made.user_id,
           row_number() OVER (PARTITION BY made.user_id ORDER BY c.call_id) AS step
    FROM valid AS c
    JOIN valid AS made ON made.call_id = c.id AND made.func = 'create_bookmark'
    WHERE made.user_id IN (SELECT user_id FROM user_accounts)
),
states AS (
    SELECT DISTINCT user_id, 0::BIGINT AS step,
           []::STRUCT(id BIGINT, tconst VARCHAR, nconst VARCHAR, made TIMESTAMP)[] AS held
    FROM steps
    UNION ALL
    SELECT s.user_id, c.step,
           CASE
               WHEN c.func = 'delete_bookmark' THEN [b FOR b IN s.held IF b.id <> c.id]
               WHEN len([b FOR b IN s.held IF b.id <> c.id AND (b.tconst = c.tconst OR b.nconst = c.nconst)]) > 0
                   THEN s.held
               WHEN c.func = 'create_bookmark'
                   THEN list_append(s.held, {id: c.id, tconst: c.tconst, nconst: c.nconst, made: c.call_time})
               ELSE [
                   if(b.id = c.id,
                      {id: b.id, tconst: coalesce(c.tconst, b.tconst), nconst: coalesce(c.nconst, b.nconst),
                       made: b.made},
                      b)
                   FOR b IN s.held
               ]
           END
    FROM states AS s
    JOIN steps AS c ON c.user_id = s.user_id AND c.step = s.step + 1
)
SELECT b.id AS bookmark_id, user_id, b.tconst, b.nconst, b.made AS bookmark_time
FROM (SELECT user_id, unnest(arg_max(held, step)) AS b FROM states GROUP BY user_id)
