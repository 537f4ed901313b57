SELECT nconst, count(DISTINCT profession) FILTER (retired) AS links_deleted,
       count(*) FILTER (retired) AS credits_deleted, count(*) FILTER (retired IS NOT TRUE) AS credits_left
FROM (SELECT *, profession IN ('self', 'stock_footage') AS retired FROM ${build_credits})
GROUP BY nconst
HAVING links_deleted > 0
