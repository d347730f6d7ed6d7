WITH {stored},
chosen AS (SELECT *, 0 AS scope FROM stored WHERE dir_year = '2018' AND dir_month = '02'),
{runs}
SELECT rank_no, flow_from, '3' AS flow_to, path_count AS weight FROM runs WHERE path[-1] = 3
