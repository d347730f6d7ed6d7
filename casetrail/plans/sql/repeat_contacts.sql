WITH {paths},
followed AS (
    SELECT *, lead(path_start) OVER history - path_end <= 86400000 AS came_back,
           lead(is_resolved) OVER history AND lead(path[-1]) OVER history = path[-1] AS same_page
    FROM paths
    WINDOW history AS (PARTITION BY userid ORDER BY path_no)
)
SELECT path[-1] AS success_page, count(*) AS resolutions, count(*) FILTER (came_back) AS return_count,
       count(*) FILTER (came_back AND same_page) AS same_page_returns,
       return_count / resolutions AS return_rate
FROM followed
WHERE is_resolved
GROUP BY success_page
