WITH {paths}
SELECT path[:depth]::VARCHAR AS prefix_text, depth::INT AS depth, count(*) AS path_count,
       count(*) FILTER (is_resolved AND depth = path_length) AS resolved_here,
       count(DISTINCT path[depth + 1]) AS branches, avg(path_length - depth) AS mean_pages_left
FROM (SELECT *, unnest(generate_series(1, path_length)) AS depth FROM paths)
GROUP BY ALL
HAVING count(*) >= 10
