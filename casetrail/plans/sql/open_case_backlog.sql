WITH {paths},
changes AS (
    SELECT path_start AS millis, 1 AS change FROM paths
    UNION ALL
    SELECT path_end, -1 FROM paths WHERE is_resolved
)
SELECT epoch_ms(date_trunc('hour', epoch_ms(millis))) AS hour_start,
       count(*) FILTER (change = 1) AS opened, count(*) FILTER (change = -1) AS closed,
       (sum(sum(change)) OVER (ORDER BY hour_start))::BIGINT AS backlog
FROM changes
GROUP BY hour_start
