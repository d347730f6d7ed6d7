WITH {paths}
SELECT path_length, count(*) AS path_count, count(DISTINCT path) AS distinct_paths,
       count(*) / sum(count(*)) OVER () AS path_share,
       sum(count(*)) OVER (ORDER BY path_length) / sum(count(*)) OVER () AS cumulative_share
FROM paths
GROUP BY path_length
