WITH chosen AS (
    SELECT 0 AS scope, user_id AS who, ts AS millis, event_id AS tie, event_type AS page,
           event_type = 'purchase' AS resolves
    FROM events
    WHERE event_type IS NOT NULL
),
{pieces}
SELECT (row_number() OVER (ORDER BY count(*) DESC, path))::INT AS rank_no,
       path AS journey, count(*) AS journey_count
FROM pieces
GROUP BY path
QUALIFY rank_no <= 1000
