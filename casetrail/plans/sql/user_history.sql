WITH {paths}
SELECT userid, (click_no - 1) // 1000 + 1 AS block_no, count(*)::INT AS click_count,
       list(epochtime ORDER BY click_no) AS epochtimes, list(pageid_origin ORDER BY click_no) AS origins,
       list(pageid_target ORDER BY click_no) AS targets, list(case_status ORDER BY click_no) AS statuses
FROM placed
GROUP BY userid, block_no
