WITH {visits},
held AS (
    SELECT *, count(*) OVER (PARTITION BY pageid) AS holders
    FROM (SELECT DISTINCT userid, path_no, pageid FROM visits)
)
SELECT a.pageid AS page_a, b.pageid AS page_b, count(*) AS both_count,
       count(*) * (SELECT count(*) FROM paths) / (a.holders * b.holders) AS lift,
       count(*) / (a.holders + b.holders - count(*)) AS jaccard
FROM held AS a JOIN held AS b USING (userid, path_no)
WHERE a.pageid < b.pageid
GROUP BY a.pageid, b.pageid, a.holders, b.holders
HAVING count(*) >= 10
