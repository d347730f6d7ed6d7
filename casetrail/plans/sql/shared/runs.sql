{pieces},
-- A run per `scope`. A user whose last click resolves adds the empty path.
run_paths AS (
    SELECT scope, path FROM pieces
    UNION ALL
    SELECT scope, []::BIGINT[] FROM placed GROUP BY scope, who HAVING last(resolves ORDER BY click_no)
),
runs AS (
    SELECT scope, (row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, path))::INT AS rank_no,
           path, count(*) AS path_count,
           CASE WHEN len(path) = 1 THEN 'self' ELSE path[:-2]::VARCHAR END AS flow_from
    FROM run_paths
    GROUP BY scope, path
    QUALIFY rank_no <= 1000
)
