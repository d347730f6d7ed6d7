WITH {versions},
today AS (SELECT * FROM versions WHERE until IS NULL),
links AS (SELECT DISTINCT pageid AS from_page, unnest(links) AS to_page FROM today WHERE NOT is_removed),
lost AS (
    SELECT pageid_origin AS from_page, pageid_target AS to_page, count(*) AS clicks
    FROM click_log
    WHERE epochtime IS NOT NULL AND NOT EXISTS (
        SELECT * FROM versions
        WHERE pageid = pageid_target AND NOT is_removed
          AND since <= epochtime AND (epochtime < until OR until IS NULL)
    )
    GROUP BY ALL
)
SELECT from_page, to_page, since::BIGINT AS removed_at, coalesce(clicks, 0) AS lost_clicks
FROM links LEFT JOIN lost USING (from_page, to_page) LEFT JOIN today ON pageid = to_page
WHERE to_page IS NOT NULL AND is_removed IS NOT FALSE
