SELECT * FROM stored_clicks
WHERE dir_year = '2018' AND dir_month = '02'
  AND (dir_day = '12' AND dir_hour IN ('22', '23') OR dir_day = '13' AND dir_hour IN ('00', '01'))
