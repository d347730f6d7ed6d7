WITH RECURSIVE {paths},
{links},
pairs AS (
    SELECT path[1] AS entry_page, path[-1] AS success_page, count(*) AS path_count,
           sum(path_length - 1)::BIGINT AS total_hops
    FROM paths
    WHERE is_resolved AND path[1] <> path[-1]
    GROUP BY ALL
),
reached AS (
    SELECT DISTINCT entry_page, entry_page AS success_page, 0 AS distance FROM pairs
    UNION
    SELECT entry_page, to_page, distance + 1
    FROM reached JOIN links ON from_page = success_page
    WHERE distance < 4
)
SELECT entry_page, success_page, path_count, total_hops, min(distance) AS link_distance,
       total_hops - path_count * link_distance AS excess_hops
FROM pairs LEFT JOIN reached USING (entry_page, success_page)
GROUP BY entry_page, success_page, path_count, total_hops
