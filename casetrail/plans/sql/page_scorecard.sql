WITH {visits}
SELECT pageid, count(*) AS visits, count(DISTINCT [userid, path_no]) AS path_count,
       count(DISTINCT userid) AS user_count, count(*) FILTER (position = 1) AS entries,
       count(*) FILTER (page_after IS NULL AND is_resolved) AS resolutions,
       count(*) FILTER (page_after IS NULL AND NOT is_resolved) AS open_ends,
       resolutions / count(*) AS resolution_rate
FROM visits
GROUP BY pageid
