WITH texts AS (
    SELECT line_text AS text FROM click_lines WHERE starts_with(file_name, 'clickstreams-20180130')
),
{fields},
chosen AS (
    SELECT 0 AS scope, userid AS who, millis, page,
           case_status IS NOT DISTINCT FROM 'True' AS resolves, resolves AS tie
    FROM typed
),
{runs}
SELECT count(DISTINCT path) AS distinct_paths, count(*) AS total_paths,
       (SELECT count(*) FROM chosen WHERE who IS NULL OR millis IS NULL) AS rejected_lines
FROM run_paths
