WITH {stored},
chosen AS (SELECT *, day_folder AS scope FROM stored),
{runs},
earlier AS (SELECT * FROM runs WHERE scope = 'year=2018/month=02/day=12'),
later AS (SELECT * FROM runs WHERE scope = 'year=2018/month=02/day=13')
SELECT path, earlier.rank_no AS rank_before, earlier.path_count AS count_before,
       later.rank_no AS rank_after, later.path_count AS count_after,
       CASE sign(rank_after - rank_before)
           WHEN -1 THEN 'rose' WHEN 0 THEN 'held' WHEN 1 THEN 'fell'
           ELSE if(rank_after IS NULL, 'left', 'entered')
       END AS movement
FROM earlier FULL JOIN later USING (path)
