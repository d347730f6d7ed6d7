WITH {paths},
lengths AS (
    SELECT path_length, (sum(count(*)) OVER (ORDER BY path_length DESC))::BIGINT AS at_risk,
           count(*) FILTER (is_resolved) AS resolved_count,
           count(*) FILTER (NOT is_resolved) AS open_count
    FROM paths
    GROUP BY path_length
)
SELECT *, resolved_count / at_risk AS hazard,
       product(1 - resolved_count / at_risk) OVER (ORDER BY path_length) AS still_unsolved
FROM lengths
