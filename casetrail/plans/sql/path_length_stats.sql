WITH {paths}
SELECT path_kind, count(path_length) AS path_count, avg(path_length) AS mean_length,
       var_pop(path_length) AS population_variance, var_samp(path_length) AS sample_variance,
       min(path_length) AS min_length, max(path_length) AS max_length
FROM (VALUES ('all'), ('resolved'), ('open')) AS kinds (path_kind)
LEFT JOIN paths ON path_kind IN ('all', if(is_resolved, 'resolved', 'open'))
GROUP BY path_kind
