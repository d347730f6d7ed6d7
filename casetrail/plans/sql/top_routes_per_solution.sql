WITH {paths}
SELECT path[-1] AS success_page,
       (row_number() OVER (solution ORDER BY count(*) DESC, path))::INT AS rank_no,
       path, count(*) AS path_count, count(*) / sum(count(*)) OVER solution AS route_share
FROM paths
WHERE is_resolved
GROUP BY path
WINDOW solution AS (PARTITION BY path[-1])
QUALIFY rank_no <= 10
