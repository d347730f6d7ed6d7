WITH texts AS (SELECT file_name, line_text AS text FROM click_lines),
{fields}
SELECT file_name, epochtime, userid, pageid_origin, pageid_target, case_status,
       CASE WHEN body IS NULL THEN 'broken' WHEN who IS NULL THEN 'no_user'
            WHEN moment IS NULL THEN 'no_time' ELSE 'stored' END AS outcome,
       CASE WHEN outcome = 'stored' THEN strftime(moment, 'year=%Y/month=%m/day=%d/hour=%H') END AS folder
FROM typed
