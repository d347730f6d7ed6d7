WITH {stored},
filed AS (
    SELECT *, concat_ws('/', coalesce(dir_year, 'none'), coalesce(dir_month, 'none'),
                        coalesce(dir_day, 'none'), coalesce(dir_hour, 'none')) AS folder
    FROM stored
)
SELECT folder, count(*) AS row_count,
       count(*) - count(millis) AS bad_time, count(*) - count(who) AS bad_user,
       count(*) - count(origin) AS bad_origin, count(*) - count(page) AS bad_target,
       count(*) - count(flag) AS bad_flag,
       count(*) FILTER (flag AND case_status <> 'True') AS odd_true,
       count(*) - count(DISTINCT [epochtime, userid, pageid_origin, pageid_target, case_status]) AS repeats,
       count(*) FILTER (strftime(moment, '%Y/%m/%d/%H') <> folder) AS misfiled
FROM filed
GROUP BY folder
