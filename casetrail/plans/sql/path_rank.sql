WITH {paths}
SELECT (row_number() OVER (ORDER BY count(*) DESC, path))::INT AS rank_no, path, count(*) AS path_count
FROM paths
GROUP BY path
QUALIFY rank_no <= 1000
