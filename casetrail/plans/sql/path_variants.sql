WITH {paths},
kept AS (SELECT path, count(*) AS n FROM paths WHERE path_length >= 3 GROUP BY path),
shortened AS (
    SELECT path, n, spot, path[:spot - 1] || path[spot + 1:] AS rest
    FROM (SELECT *, unnest(generate_series(1, len(path))) AS spot FROM kept)
),
neighbours AS (
    SELECT a.path, a.n, b.path AS main, b.n AS main_n FROM shortened AS a JOIN shortened AS b USING (spot, rest)
    UNION ALL
    SELECT a.path, a.n, b.path, b.n FROM shortened AS a JOIN kept AS b ON a.rest = b.path
    UNION ALL
    SELECT a.path, a.n, b.path, b.n FROM kept AS a JOIN shortened AS b ON a.path = b.rest
)
SELECT path::VARCHAR AS path_text, n AS path_count, main::VARCHAR AS main_text, main_n AS main_count
FROM neighbours
WHERE main_n > n
QUALIFY row_number() OVER (PARTITION BY path ORDER BY main_n DESC, main) = 1
