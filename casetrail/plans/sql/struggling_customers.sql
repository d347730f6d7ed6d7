WITH {paths},
judged AS (
    SELECT *, (SELECT list_sort(list(path_length))[(99 * count(*) + 99) // 100] FROM paths) AS length_limit
    FROM paths
)
SELECT userid, count(*) AS path_count, count(*) FILTER (path_length > length_limit) AS long_paths,
       max(path_length) AS max_length,
       bool_or(path_length > length_limit AND NOT is_resolved) AS still_open, length_limit
FROM judged
GROUP BY userid, length_limit
HAVING long_paths > 0
