WITH {paths},
losses AS (
    SELECT grain, path_start - (path_start % width + width) % width AS slice_start,
           count(*) FILTER (epochtime - path_start >= width - (path_start % width + width) % width) AS cut_off
    FROM (SELECT *, unnest(['hour', 'day']) AS grain, unnest([3600000, 86400000]) AS width FROM paths)
    JOIN pieced USING (userid, piece)
    GROUP BY grain, slice_start, userid, piece
)
SELECT grain, slice_start, count(*) AS paths_started, count(*) FILTER (cut_off > 0) AS paths_cut,
       sum(cut_off)::BIGINT AS clicks_cut_off, paths_cut / paths_started AS cut_share
FROM losses
GROUP BY grain, slice_start
