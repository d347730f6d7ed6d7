WITH {messages},
chosen AS (SELECT *, moment::DATE AS scope, resolves AS tie FROM clicks WHERE moment IS NOT NULL),
{runs}
SELECT scope AS run_date, flow_from, path[-1]::VARCHAR AS flow_to, path_count AS weight
FROM runs
WHERE len(path) > 0
