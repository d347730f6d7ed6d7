SELECT concat(epochtime, ',', userid, ',', pageid_origin, ',', pageid_target, ',',
              CASE case_status WHEN true THEN 'True' WHEN false THEN 'False' END) AS csv_line
FROM click_log
