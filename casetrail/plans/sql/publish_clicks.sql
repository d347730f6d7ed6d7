SELECT coalesce(userid::VARCHAR, 'None') AS msg_key,
       '{"epochtime": "' || coalesce(epochtime::VARCHAR, 'None')
       || '", "userid": "' || msg_key
       || '", "pageid_origin": "' || coalesce(pageid_origin::VARCHAR, 'None')
       || '", "pageid_target": "' || coalesce(pageid_target::VARCHAR, 'None')
       || '", "case_status": "'
       || CASE case_status WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'None' END
       || '"}' AS msg_value
FROM click_log
