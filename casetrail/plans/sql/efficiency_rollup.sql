WITH {paths}
SELECT grain, epoch_ms(date_trunc(grain, epoch_ms(path_start))) AS period_start,
       count(*) AS path_count, count(DISTINCT userid) AS user_count,
       count(DISTINCT path) AS distinct_paths, avg(is_resolved::INT) AS resolved_share,
       avg(path_length) AS mean_length, var_pop(path_length) AS length_variance
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM paths)
GROUP BY ALL
