WITH {paths},
counted AS (SELECT path, count(*) AS path_count FROM paths WHERE is_resolved GROUP BY path)
SELECT path[1] AS entry_page, path[-1] AS success_page, path, len(path)::INT AS path_length,
       path_count, (sum(path_count) OVER pair)::BIGINT AS pair_paths
FROM counted
WINDOW pair AS (PARTITION BY path[1], path[-1])
QUALIFY row_number() OVER (pair ORDER BY len(path), path_count DESC, path) = 1
