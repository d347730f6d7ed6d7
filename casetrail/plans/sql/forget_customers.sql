WITH judged AS (
    SELECT epochtime, userid, pageid_origin, pageid_target, case_status,
           nullif(dir_year, '') AS dir_year, nullif(dir_month, '') AS dir_month,
           nullif(dir_day, '') AS dir_day, nullif(dir_hour, '') AS dir_hour,
           (try_cast(regexp_extract(userid, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
                IN (SELECT userid FROM erasure_requests)) IS TRUE AS is_erased
    FROM stored_clicks
)
SELECT * EXCLUDE (is_erased),
       bool_or(is_erased) OVER (PARTITION BY dir_year, dir_month, dir_day, dir_hour) AS folder_rewritten
FROM judged
QUALIFY NOT is_erased
