robots AS (
    SELECT userid, sum(n)::BIGINT AS click_count, max(n) AS busiest_minute
    FROM (
        SELECT userid, count(*) AS n
        FROM click_log
        WHERE userid IS NOT NULL AND epochtime IS NOT NULL
        GROUP BY userid, floor(epochtime / 60000)
    )
    GROUP BY userid
    HAVING click_count >= 1000 OR busiest_minute >= 30
)
