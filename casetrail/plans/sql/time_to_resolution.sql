WITH {paths},
entries AS (
    SELECT path[1] AS entry_page, count(*) AS n, list_sort(list(path_end - path_start)) AS times,
           count(*) FILTER (path_end - path_start <= 300000) AS quick
    FROM paths
    WHERE is_resolved
    GROUP BY entry_page
)
SELECT entry_page, n AS path_count, times[(n + 1) // 2] AS median_ms,
       times[(9 * n + 9) // 10] AS p90_ms, times[n] AS max_ms, quick / n AS quick_share
FROM entries
