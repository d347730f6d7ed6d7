WITH {versions},
clicked AS (
    SELECT pageid_origin AS from_page, pageid_target AS to_page, count(*) AS clicks,
           count(*) FILTER (NOT is_removed AND list_contains(links, pageid_target)) AS by_link
    FROM click_log
    LEFT JOIN versions
           ON pageid = pageid_origin AND since <= epochtime AND coalesce(epochtime < until, true)
    WHERE epochtime IS NOT NULL AND pageid_origin IS NOT NULL AND pageid_target IS NOT NULL
    GROUP BY ALL
),
linked AS (
    SELECT DISTINCT pageid AS from_page, unnest(links) AS to_page, true AS is_link
    FROM versions
    WHERE until IS NULL AND NOT is_removed
)
SELECT from_page, to_page, is_link IS TRUE AS is_current_link,
       coalesce(by_link, 0) AS link_clicks, coalesce(clicks - by_link, 0) AS other_clicks
FROM clicked FULL JOIN linked USING (from_page, to_page)
WHERE to_page IS NOT NULL
