WITH {messages}
SELECT DISTINCT millis AS epochtime, who AS userid, origin AS pageid_origin, page AS pageid_target,
       resolves AS case_status
FROM trusted
