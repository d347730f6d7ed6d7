WITH {paths},
starts AS (SELECT *, unnest(generate_series(1, path_length)) AS start FROM paths),
stretches AS (SELECT *, unnest([2, 3, 4, 5]) AS size FROM starts)
SELECT path[start:start + size - 1]::VARCHAR AS subpath_text, size AS subpath_length,
       count(*) AS occurrences, count(DISTINCT [userid, path_no]) AS path_count,
       count(*) FILTER (is_resolved AND start + size - 1 = path_length) AS solving_count
FROM stretches
WHERE start + size - 1 <= path_length
GROUP BY subpath_text, size
HAVING path_count >= 10
