WITH {paths},
assigned AS (
    SELECT userid, experiment, min(variant) AS variant, min(assigned_at) AS since
    FROM experiment_assignments
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY userid, experiment
    HAVING count(DISTINCT variant) = 1
),
users AS (
    SELECT experiment, variant, metric, userid, count(*) AS n,
           sum(CASE metric WHEN 'length' THEN path_length ELSE is_resolved::INT END) AS total
    FROM paths JOIN assigned USING (userid), (VALUES ('length'), ('resolved')) metrics (metric)
    WHERE path_start >= since
    GROUP BY experiment, variant, metric, userid
),
centred AS (
    SELECT *, sum(total) OVER arm / sum(n) OVER arm AS mean
    FROM users WINDOW arm AS (PARTITION BY experiment, variant, metric)
),
arms AS (
    SELECT experiment, variant, metric, sum(n)::BIGINT AS path_count, count(*) AS user_count,
           max(mean) AS mean_value,
           sqrt(sum((total - n * mean) ^ 2) * count(*) / nullif(count(*) - 1, 0)) / sum(n) AS std_error
    FROM centred
    GROUP BY experiment, variant, metric
)
SELECT a.*, a.mean_value - c.mean_value AS difference,
       sqrt(a.std_error ^ 2 + c.std_error ^ 2) AS difference_error
FROM arms a
LEFT JOIN arms c
    ON (c.experiment, c.metric, c.variant) = (a.experiment, a.metric, 'control') AND a.variant <> 'control'
