WITH {stored},
chosen AS (SELECT *, day_folder AS scope FROM stored WHERE day_folder IS NOT NULL),
{runs}
SELECT scope AS run_id, rank_no, path, path_count FROM runs
