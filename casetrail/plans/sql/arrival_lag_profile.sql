WITH {messages},
hours AS (
    SELECT millis - millis % 3600000 AS hour_start, count(*) AS n,
           count(*) FILTER (received >= millis - millis % 3600000 + 3600000) AS late_count,
           list_sort(list(received - millis)) AS lags
    FROM typed
    WHERE moment IS NOT NULL
    GROUP BY hour_start
)
SELECT hour_start, n AS message_count, late_count, lags[(n + 1) // 2] AS median_lag_ms,
       lags[(99 * n + 99) // 100] AS p99_lag_ms, lags[n] AS max_lag_ms
FROM hours
