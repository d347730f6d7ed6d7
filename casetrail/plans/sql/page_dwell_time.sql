WITH {histories},
stays AS (
    SELECT pageid_target AS pageid, count(*) AS n, list_sort(list(time_after - epochtime)) AS times
    FROM histories
    WHERE case_status IS NOT TRUE AND pageid_target IS NOT NULL AND time_after - epochtime <= 1800000
    GROUP BY pageid_target
)
SELECT pageid, n AS dwell_count, list_avg(times) AS mean_ms,
       times[(n + 1) // 2] AS median_ms, times[(9 * n + 9) // 10] AS p90_ms
FROM stays
