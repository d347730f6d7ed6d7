WITH {paths},
marked AS (
    SELECT *, lag(case_status) OVER history OR epochtime - lag(epochtime) OVER history > 1800000 AS starts
    FROM placed
    WINDOW history AS (PARTITION BY userid ORDER BY click_no)
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (starts) OVER (PARTITION BY userid ORDER BY click_no) AS case_no
    FROM marked
)
SELECT userid, case_no, min(epochtime) AS case_start, max(epochtime) AS case_end,
       coalesce(list(pageid_target ORDER BY click_no) FILTER (pageid_target IS NOT NULL), []) AS path,
       CASE WHEN bool_or(case_status) THEN 'resolved'
            WHEN case_no = max(case_no) OVER (PARTITION BY userid) AND case_end >= 1518996600000 THEN 'open'
            ELSE 'abandoned' END AS outcome
FROM numbered
GROUP BY userid, case_no
