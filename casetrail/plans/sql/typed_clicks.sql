WITH {stored}
SELECT millis AS epochtime, who AS userid, origin AS pageid_origin, page AS pageid_target,
       flag AS case_status,
       CASE WHEN who IS NULL THEN 'no_user' WHEN millis IS NULL THEN 'no_time' END AS reject_reason
FROM stored
