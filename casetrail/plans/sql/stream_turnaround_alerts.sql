WITH {messages},
chosen AS (SELECT *, 0 AS scope, msg_offset AS tie FROM trusted),
{pieces},
judged AS (
    SELECT *, lag(page) OVER path = lead(page) OVER path AND lag(page) OVER path <> page AS turns
    FROM pieced
    WHERE page IS NOT NULL
    WINDOW path AS (PARTITION BY who, piece ORDER BY click_no)
)
SELECT hour_start, page AS pageid, count(*) AS visits, count(*) FILTER (turns) AS pivots,
       pivots >= 3 AND 5 * pivots >= visits AS is_alert
FROM judged
GROUP BY hour_start, page
HAVING pivots > 0
