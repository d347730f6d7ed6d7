WITH {messages},
chosen AS (SELECT *, 0 AS scope, msg_offset AS tie FROM clicks),
{pieces}
SELECT (row_number() OVER (ORDER BY count(*) DESC, path))::INT AS rank_no, path, count(*) AS path_count
FROM pieces
WHERE is_resolved
GROUP BY path
QUALIFY rank_no <= 1000
