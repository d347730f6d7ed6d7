WITH {stored},
chosen AS (
    SELECT *, day_folder || '/hour=' || dir_hour AS scope
    FROM stored
    WHERE day_folder IS NOT NULL AND dir_hour ~ '^\d\d$'
),
{runs}
SELECT scope AS run_id, count(*) AS ranked_paths, sum(path_count)::BIGINT AS total_count
FROM runs
GROUP BY scope
