WITH {stored}
SELECT epochtime, userid, pageid_origin, pageid_target, case_status,
       strftime(moment, '%Y') AS dir_year, strftime(moment, '%m') AS dir_month,
       strftime(moment, '%d') AS dir_day, strftime(moment, '%H') AS dir_hour, count(*) AS copies
FROM stored
GROUP BY epochtime, userid, pageid_origin, pageid_target, case_status, moment
