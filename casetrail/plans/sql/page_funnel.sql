WITH {paths},
remainders AS (
    SELECT userid, is_resolved,
           path[list_position(path, 0) + 1:] AS after_1,
           after_1[list_position(after_1, 1) + 1:] AS after_2,
           after_2[list_position(after_2, 4) + 1:] AS after_3,
           after_3[list_position(after_3, 9) + 1:] AS after_4
    FROM paths
),
steps AS (
    SELECT step_no, pageid::BIGINT AS pageid, count(userid) AS path_count,
           count(DISTINCT userid) AS user_count, count(*) FILTER (is_resolved) AS resolved_count
    FROM (VALUES (1, 0), (2, 1), (3, 4), (4, 9)) AS funnel (step_no, pageid)
    LEFT JOIN remainders ON [after_1, after_2, after_3, after_4][step_no] IS NOT NULL
    GROUP BY ALL
)
SELECT *, path_count / nullif(
    coalesce(lag(path_count) OVER (ORDER BY step_no), (SELECT count(*) FROM paths)), 0
) AS conversion
FROM steps
