WITH {visits}
SELECT last_page AS success_page, (path_length - position - 1)::INT AS steps_left,
       pageid AS from_page, page_after AS to_page,
       count(*) AS weight, count(*) FILTER (position = 1) AS entering
FROM visits
WHERE is_resolved AND page_after IS NOT NULL
GROUP BY ALL
