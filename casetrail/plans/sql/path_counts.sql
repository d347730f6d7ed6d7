WITH {paths}
SELECT path::VARCHAR AS path_text, count(*) AS path_count, count(DISTINCT userid) AS user_count,
       sum(count(*)) OVER (ORDER BY count(*) DESC) / sum(count(*)) OVER () AS coverage
FROM paths
GROUP BY path
