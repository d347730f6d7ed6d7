WITH {messages},
chosen AS (
    SELECT *, [hour_start, 0] AS scope, msg_offset AS tie FROM clicks WHERE received - 3600000 < hour_start
    UNION ALL
    SELECT *, [hour_start, 1], msg_offset FROM clicks
),
{pieces}
SELECT scope[1] AS hour_start, path::VARCHAR AS path_text,
       count(*) FILTER (scope[2] = 0) AS count_before, count(*) FILTER (scope[2] = 1) AS count_after
FROM pieces
GROUP BY scope[1], path
HAVING count_before <> count_after
