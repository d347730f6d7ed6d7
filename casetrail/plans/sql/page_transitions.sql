SELECT pageid_origin, pageid_target, count(*) AS hops, count(DISTINCT userid) AS user_count,
       count(*) FILTER (case_status) AS resolutions,
       count(*) / sum(count(*)) OVER (PARTITION BY pageid_origin) AS probability
FROM click_log
WHERE pageid_origin IS NOT NULL AND pageid_target IS NOT NULL
GROUP BY pageid_origin, pageid_target
