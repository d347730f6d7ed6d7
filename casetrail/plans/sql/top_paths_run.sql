WITH {stored},
chosen AS (SELECT *, 0 AS scope FROM stored WHERE day_folder = 'year=2018/month=02/day=13'),
{runs}
SELECT rank_no, path, path_count FROM runs
