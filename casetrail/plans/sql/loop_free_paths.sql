WITH RECURSIVE {paths},
walked AS (
    SELECT path, count(*) AS n, 1 AS position, path[:1] AS route FROM paths GROUP BY path
    UNION ALL
    SELECT path, n, position + 1,
           CASE WHEN list_contains(route, path[position + 1])
                THEN route[:list_position(route, path[position + 1])]
                ELSE list_append(route, path[position + 1]) END
    FROM walked
    WHERE position < len(path)
)
SELECT route::VARCHAR AS route_text, sum(n)::BIGINT AS path_count, count(*) AS variants,
       sum(n * (len(path) - len(route)))::BIGINT AS wasted_clicks
FROM walked
WHERE position = len(path)
GROUP BY route
