-- The five text fields of `fields` as numbers and a flag, and the time as a calendar time.
typed AS (
    SELECT *,
           try_cast(regexp_extract(epochtime, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS millis,
           try_cast(regexp_extract(userid, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS who,
           try_cast(regexp_extract(pageid_origin, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS origin,
           try_cast(regexp_extract(pageid_target, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS page,
           CASE WHEN lower(trim(case_status, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
                WHEN lower(trim(case_status, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false
           END AS flag,
           CASE WHEN millis BETWEEN 0 AND 253402300799999 THEN epoch_ms(millis) END AS moment
    FROM fields
)
