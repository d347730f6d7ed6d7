WITH RECURSIVE {chain},
chances AS (
    SELECT 0 AS made, pageid, solves AS chance FROM stops
    UNION ALL
    SELECT max(made) + 1, options.pageid, sum(solved + probability * chance)
    FROM (
        SELECT pageid, page_after, probability, 0 AS solved FROM moves
        UNION ALL
        SELECT pageid, pageid, 0, solves FROM stops
    ) AS options
    JOIN chances ON chances.pageid = page_after
    WHERE made < 10
    GROUP BY options.pageid
)
SELECT pageid, max(chance) FILTER (made = 0) AS within_0, max(chance) FILTER (made = 3) AS within_3,
       max(chance) FILTER (made = 10) AS within_10
FROM chances
GROUP BY pageid
