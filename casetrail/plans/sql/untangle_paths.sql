WITH RECURSIVE clicks AS (
    SELECT *, row_number() OVER (ORDER BY epochtime, event_id) AS click_no
    FROM (SELECT DISTINCT * FROM click_log WHERE userid IS NOT NULL AND epochtime IS NOT NULL)
),
linked AS (
    SELECT c.*, CASE WHEN c.epochtime::HUGEINT - p.epochtime <= 1800000 THEN p.event_id END AS parent
    FROM clicks c
    ASOF LEFT JOIN (SELECT * FROM clicks WHERE case_status IS NOT TRUE) p
        ON p.userid = c.userid AND p.pageid_target = c.pageid_origin AND p.click_no < c.click_no
),
chains AS (
    SELECT event_id AS end_id, * FROM linked
    WHERE event_id NOT IN (SELECT parent FROM linked WHERE parent IS NOT NULL)
    UNION ALL
    SELECT end_id, linked.* FROM chains JOIN linked ON linked.event_id = chains.parent
)
SELECT end_id AS event_id, userid, arg_min(event_id, click_no) AS first_event_id,
       coalesce(list(pageid_target ORDER BY click_no) FILTER (pageid_target IS NOT NULL), []) AS path,
       min(epochtime) AS path_start, max(epochtime) AS path_end,
       bool_or(case_status IS TRUE) AS is_resolved
FROM chains
GROUP BY end_id, userid
