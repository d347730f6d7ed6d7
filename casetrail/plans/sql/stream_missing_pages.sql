WITH {messages},
{versions}
SELECT page AS pageid, count(*) AS hits, min(millis) AS first_hit, max(millis) AS last_hit,
       count(DISTINCT origin) AS origin_count
FROM clicks
WHERE page IS NOT NULL AND NOT EXISTS (
    SELECT * FROM versions
    WHERE versions.pageid = page AND NOT is_removed AND since <= millis AND coalesce(millis < until, true)
)
GROUP BY page
