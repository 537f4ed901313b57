WITH missed AS (
    SELECT search_text, count(DISTINCT call_id) AS call_count, count(DISTINCT user_id) AS user_count
    FROM user_calls
    WHERE func = 'simple_search' AND search_text IS NOT NULL
      AND search_text NOT IN (SELECT search_text FROM ${simple_search})
    GROUP BY search_text
),
cuts AS (
    SELECT search_text, left(lower(search_text), cut) AS head, substr(lower(search_text), cut + 1) AS tail
    FROM (SELECT search_text, unnest(range(length(search_text) + 1)) AS cut FROM missed)
),
suggestions AS (
    SELECT search_text, first(word ORDER BY uses DESC, word) AS suggestion
    FROM cuts
    JOIN (SELECT word, count(DISTINCT tconst) AS uses FROM wi WHERE field = 't' GROUP BY word) AS words
      ON abs(length(word) - length(search_text)) <= 1 AND starts_with(word, head)
    WHERE word <> head || tail
      AND (word = head || substr(tail, 2) OR substr(word, length(head) + 2) IN (tail, substr(tail, 2)))
    GROUP BY search_text
)
SELECT * FROM missed LEFT JOIN suggestions USING (search_text)
