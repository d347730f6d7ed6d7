WITH {paths}
SELECT path::VARCHAR AS path_text, count(*) FILTER (is_resolved) AS resolved_count,
       count(*) FILTER (NOT is_resolved) AS open_count,
       max(path_end) FILTER (is_resolved) AS last_resolved
FROM paths
GROUP BY path
