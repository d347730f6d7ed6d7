WITH {messages}
SELECT millis - millis % 900000 - back * 900000 AS window_start, page AS pageid, count(*) AS visits,
       count(*) FILTER (resolves) AS resolutions, resolutions / visits AS resolution_rate
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM clicks)
WHERE page IS NOT NULL AND moment IS NOT NULL
GROUP BY window_start, page
