WITH RECURSIVE {versions},
today AS (SELECT pageid, links FROM versions WHERE until IS NULL AND NOT is_removed),
links AS (SELECT pageid AS from_page, unnest(links) AS to_page FROM today),
reached (pageid, depth) USING KEY (pageid) AS (
    SELECT pageid, 0 FROM today WHERE pageid = 0
    UNION ALL
    SELECT DISTINCT to_page, depth + 1
    FROM reached JOIN links ON from_page = pageid
    WHERE to_page NOT IN (SELECT pageid FROM recurring.reached)
)
SELECT pageid, depth, count(event_id) AS visits, count(*) FILTER (case_status) AS resolutions
FROM today LEFT JOIN reached USING (pageid) LEFT JOIN click_log ON pageid_target = pageid
GROUP BY pageid, depth
