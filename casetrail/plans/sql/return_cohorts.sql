WITH {paths},
dated AS (
    SELECT *, epoch_ms(date_trunc('week', epoch_ms(path_start))) AS week_start,
           min(week_start) OVER (PARTITION BY userid) AS cohort_start
    FROM paths
),
cohorts AS (SELECT cohort_start, count(DISTINCT userid) AS size FROM dated GROUP BY cohort_start)
SELECT cohort_start, (week_start - cohort_start) // 604800000 AS periods_later,
       count(DISTINCT userid) AS user_count, count(*) AS path_count,
       avg(is_resolved::INT) AS resolved_share, avg(path_length) AS mean_length,
       count(DISTINCT userid) / size AS return_share
FROM dated JOIN cohorts USING (cohort_start)
GROUP BY cohort_start, week_start, size
